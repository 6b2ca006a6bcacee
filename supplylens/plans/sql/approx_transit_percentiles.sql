-- Exact counts and exact rank-based median and p90 transit days per carrier.
WITH ships AS (SELECT DISTINCT * FROM shipments), ranked AS (
    SELECT carrier, transit_days,
           row_number() OVER (PARTITION BY carrier ORDER BY transit_days) AS rn,
           count(*) OVER (PARTITION BY carrier) AS n
    FROM ships
    WHERE carrier IS NOT NULL AND transit_days IS NOT NULL
)
SELECT carrier, CAST(max(n) AS BIGINT) AS shipments,
       CAST(max(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN transit_days END) AS INTEGER) AS p50_transit_days,
       CAST(max(CASE WHEN rn = CAST(ceil(0.9 * n) AS BIGINT) THEN transit_days END) AS INTEGER) AS p90_transit_days
FROM ranked
GROUP BY carrier
