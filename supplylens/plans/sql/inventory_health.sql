-- Stock, sales, turnover and share below reorder per family (NULL family kept).
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots)
SELECT
    p.family,
    round(avg(i.on_hand_qty), 0) AS avg_on_hand,
    CAST(sum(i.units_sold_month) AS BIGINT) AS units_sold,
    round(CAST(sum(i.units_sold_month) AS DOUBLE) / NULLIF(avg(i.on_hand_qty), 0), 1) AS turnover_ratio,
    round(100 * CAST(sum(i.below_reorder_flag) AS DOUBLE) / count(*), 1) AS pct_below_reorder
FROM snap i
JOIN products p ON p.product_id = i.product_id
GROUP BY p.family
ORDER BY turnover_ratio DESC NULLS LAST, p.family NULLS FIRST
