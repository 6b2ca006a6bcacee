-- One row per day from the first to the last purchase-order or ship date,
-- with its calendar attributes; weekday counts from Monday as 0.
WITH d AS (
    SELECT order_date AS d FROM purchase_orders
    UNION ALL
    SELECT ship_date FROM shipments
), b AS (
    SELECT min(d) AS lo, max(d) AS hi FROM d
), days AS (
    SELECT CAST(t.day AS DATE) AS day
    FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(day)
)
SELECT
    CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key,
    day AS date,
    CAST(year(day) AS INTEGER) AS year,
    CAST(quarter(day) AS INTEGER) AS quarter,
    CAST(month(day) AS INTEGER) AS month,
    monthname(day) AS month_name,
    CAST(weekofyear(day) AS INTEGER) AS iso_week,
    dayname(day) AS day_name,
    CAST(isodow(day) - 1 AS INTEGER) AS weekday,
    isodow(day) >= 6 AS is_weekend,
    month(day) IN (11, 12) AS is_peak_season
FROM days
