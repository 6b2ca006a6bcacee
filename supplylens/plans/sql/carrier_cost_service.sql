-- On-time rate against freight per unit per non-null carrier, ties to even.
WITH ships AS (SELECT DISTINCT * FROM shipments)
SELECT
    carrier,
    round_even(avg(on_time_flag) * 100, 1) AS on_time_pct,
    round_even(CAST(coalesce(sum(freight_cost), 0) AS DOUBLE) / NULLIF(coalesce(sum(qty), 0), 0), 3)
        AS freight_per_unit
FROM ships
WHERE carrier IS NOT NULL
GROUP BY carrier
ORDER BY carrier
