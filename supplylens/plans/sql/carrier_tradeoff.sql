-- Carrier shipments, on-time rate, transit days and freight per unit.
WITH ships AS (SELECT DISTINCT * FROM shipments)
SELECT
    carrier,
    CAST(count(*) AS BIGINT) AS shipments,
    round(100 * CAST(coalesce(sum(on_time_flag), 0) AS DOUBLE) / count(*), 1) AS on_time_pct,
    round(avg(transit_days), 1) AS avg_transit_days,
    round(CAST(sum(freight_cost) AS DOUBLE) / NULLIF(sum(qty), 0), 3) AS freight_per_unit
FROM ships
GROUP BY carrier
ORDER BY freight_per_unit NULLS FIRST, carrier NULLS FIRST
