-- Turnover against the rounded mean stock per non-null family, ties to even.
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots), fam AS (
    SELECT p.family,
           round_even(avg(i.on_hand_qty), 0) AS avg_on_hand,
           CAST(coalesce(sum(i.units_sold_month), 0) AS BIGINT) AS units_sold,
           round_even(avg(i.below_reorder_flag) * 100, 1) AS pct_below_reorder
    FROM snap i
    JOIN products p ON p.product_id = i.product_id
    WHERE p.family IS NOT NULL
    GROUP BY p.family
)
SELECT family, avg_on_hand, units_sold,
       round_even(CAST(units_sold AS DOUBLE) / NULLIF(avg_on_hand, 0), 1) AS turnover,
       pct_below_reorder
FROM fam
ORDER BY turnover DESC NULLS LAST, family
