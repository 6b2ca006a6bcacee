-- The demand forecast rebuilt without the last twelve snapshot months and
-- compared with them per product family: weighted absolute percentage error,
-- bias, and the error of the level alone (no seasonal index).
WITH snap AS (
    SELECT DISTINCT * FROM inventory_snapshots
), all_rows AS (
    SELECT product_id, warehouse_id, date_key,
           (date_key // 10000) * 12 + (date_key // 100) % 100 - 1 AS m,
           CAST(units_sold_month AS DOUBLE) AS u
    FROM snap
), cut AS (
    SELECT max(m) - 12 AS c FROM all_rows
), d AS (
    SELECT a.* FROM all_rows a, cut WHERE a.m <= cut.c
), held AS (
    SELECT a.product_id, a.warehouse_id, a.date_key, a.u FROM all_rows a, cut WHERE a.m > cut.c
), last_month AS (
    SELECT max(m) AS last FROM d
), series AS (
    SELECT
        product_id, warehouse_id,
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
), forecast AS (
    SELECT
        s.product_id, s.warehouse_id,
        CAST(strftime(last_day(make_date(CAST((s.last + t.k) // 12 AS INTEGER),
                                         CAST((s.last + t.k) % 12 + 1 AS INTEGER), 1)),
                      '%Y%m%d') AS BIGINT) AS date_key,
        round_even(s.level, 2) AS level,
        round_even(s.level * coalesce(se.idx, 1.0::DOUBLE), 1) AS forecast_units
    FROM series s
    CROSS JOIN range(1, 13) t(k)
    LEFT JOIN season se ON se.product_id = s.product_id AND se.cal = (s.last + t.k) % 12
), compared AS (
    SELECT h.product_id, h.u AS a, f.forecast_units AS f, f.level AS flat
    FROM held h
    JOIN forecast f
      ON f.product_id = h.product_id AND f.warehouse_id = h.warehouse_id AND f.date_key = h.date_key
    WHERE h.u IS NOT NULL AND f.forecast_units IS NOT NULL
), per_product AS (
    SELECT product_id, count(*) AS n, sum(a) AS actual, sum(f) AS fsum,
           sum(abs(f - a)) AS err, sum(abs(flat - a)) AS flat_err
    FROM compared
    GROUP BY product_id
), per_family AS (
    SELECT p.family, count(*) AS products, sum(pp.n) AS compared, sum(pp.actual) AS actual,
           sum(pp.fsum) AS fsum, sum(pp.err) AS err, sum(pp.flat_err) AS flat_err
    FROM per_product pp
    JOIN products p ON p.product_id = pp.product_id
    GROUP BY p.family
)
SELECT
    family,
    CAST(products AS BIGINT) AS products,
    CAST(compared AS BIGINT) AS compared,
    round_even(actual, 1) AS actual_units,
    round_even(fsum, 1) AS forecast_units,
    round_even(err / NULLIF(actual, 0), 4) AS wape,
    round_even((fsum - actual) / NULLIF(actual, 0), 4) AS bias,
    round_even(flat_err / NULLIF(actual, 0), 4) AS flat_wape
FROM per_family
ORDER BY family NULLS FIRST
