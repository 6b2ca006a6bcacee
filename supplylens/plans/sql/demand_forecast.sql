-- Forecast for the twelve months after the last snapshot month: the series'
-- mean units over the last twelve months of history times the product's
-- seasonal index of the target calendar month (1 when never observed).
WITH snap AS (
    SELECT DISTINCT * FROM inventory_snapshots
), d AS (
    SELECT product_id, warehouse_id,
           (date_key // 10000) * 12 + (date_key // 100) % 100 - 1 AS m,
           CAST(units_sold_month AS DOUBLE) AS u
    FROM snap
), last_month AS (
    SELECT max(m) AS last FROM d
), series AS (
    SELECT
        product_id, warehouse_id,
        count(u) AS history_months,
        sum(CASE WHEN m > last - 12 THEN u END)
            / NULLIF(CAST(count(CASE WHEN m > last - 12 THEN u END) AS DOUBLE), 0) AS level,
        max(last) AS last
    FROM d, last_month
    GROUP BY product_id, warehouse_id
), product_mean AS (
    SELECT product_id, sum(u) / NULLIF(CAST(count(u) AS DOUBLE), 0) AS base
    FROM d
    GROUP BY product_id
), season AS (
    SELECT d.product_id, d.m % 12 AS cal,
           (sum(d.u) / NULLIF(CAST(count(d.u) AS DOUBLE), 0)) / NULLIF(max(pm.base), 0) AS idx
    FROM d
    JOIN product_mean pm ON pm.product_id = d.product_id
    GROUP BY d.product_id, d.m % 12
), ahead AS (
    SELECT s.*, CAST(t.months_ahead AS INTEGER) AS months_ahead, s.last + t.months_ahead AS target
    FROM series s
    CROSS JOIN range(1, 13) t(months_ahead)
)
SELECT
    a.product_id,
    a.warehouse_id,
    CAST(strftime(last_day(make_date(CAST(a.target // 12 AS INTEGER), CAST(a.target % 12 + 1 AS INTEGER), 1)),
                  '%Y%m%d') AS BIGINT) AS date_key,
    a.months_ahead,
    a.history_months,
    round_even(a.level, 2) AS level,
    round_even(coalesce(se.idx, 1.0::DOUBLE), 4) AS seasonal_index,
    round_even(a.level * coalesce(se.idx, 1.0::DOUBLE), 1) AS forecast_units
FROM ahead a
LEFT JOIN season se ON se.product_id = a.product_id AND se.cal = a.target % 12
