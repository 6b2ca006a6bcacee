-- Per warehouse, non-null carrier and ship month: late share of flagged
-- shipments, mean days past the requested date of late deliveries, and the
-- change of the late share from the lane's previous month, ties to even.
WITH ships AS (
    SELECT DISTINCT shipment_id, warehouse_id, carrier, ship_date, requested_date,
           delivered_date, on_time_flag
    FROM shipments
), per_month AS (
    SELECT
        warehouse_id, carrier, strftime(ship_date, '%Y-%m') AS ship_month,
        count(*) AS shipments,
        count(delivered_date) AS delivered,
        CAST(count(*) FILTER (WHERE on_time_flag = 0) AS DOUBLE)
            / NULLIF(CAST(count(on_time_flag) AS DOUBLE), 0) * 100.0::DOUBLE AS late_pct,
        avg(CASE WHEN date_diff('day', requested_date, delivered_date) > 0
                 THEN date_diff('day', requested_date, delivered_date) END) AS delay
    FROM ships
    WHERE carrier IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    m.warehouse_id,
    w.warehouse_name,
    m.carrier,
    m.ship_month,
    m.shipments,
    m.delivered,
    round_even(m.late_pct, 1) AS late_pct,
    round_even(m.delay, 2) AS mean_delay_days,
    round_even(m.late_pct - lag(m.late_pct) OVER (PARTITION BY m.warehouse_id, m.carrier ORDER BY m.ship_month), 1)
        AS late_pct_change
FROM per_month m
JOIN warehouses w ON w.warehouse_id = m.warehouse_id
ORDER BY m.warehouse_id, m.carrier, m.ship_month
