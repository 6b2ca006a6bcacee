-- Per warehouse and non-null carrier: on-time % of known flags against the
-- carrier's on-time % over all warehouses, and the gap, ties to even.
WITH ships AS (
    SELECT DISTINCT shipment_id, warehouse_id, carrier, on_time_flag, transit_days FROM shipments
), per_site AS (
    SELECT
        warehouse_id, carrier,
        count(*) AS shipments,
        sum(CAST(on_time_flag AS BIGINT)) AS on_time,
        count(on_time_flag) AS flagged,
        avg(transit_days) AS transit
    FROM ships
    WHERE carrier IS NOT NULL
    GROUP BY warehouse_id, carrier
), rated AS (
    SELECT
        *,
        CAST(on_time AS DOUBLE) / NULLIF(CAST(flagged AS DOUBLE), 0) * 100.0::DOUBLE AS site,
        CAST(sum(on_time) OVER (PARTITION BY carrier) AS DOUBLE)
            / NULLIF(CAST(sum(flagged) OVER (PARTITION BY carrier) AS DOUBLE), 0) * 100.0::DOUBLE AS carrier_rate
    FROM per_site
)
SELECT
    r.warehouse_id,
    w.warehouse_name,
    r.carrier,
    r.shipments,
    round_even(r.site, 1) AS on_time_pct,
    round_even(r.carrier_rate, 1) AS carrier_on_time_pct,
    round_even(r.site - r.carrier_rate, 1) AS gap_pts,
    round_even(r.transit, 1) AS avg_transit_days
FROM rated r
JOIN warehouses w ON w.warehouse_id = r.warehouse_id
ORDER BY r.warehouse_id, r.carrier
