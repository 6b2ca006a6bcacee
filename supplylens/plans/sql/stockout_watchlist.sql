-- The five products most often below reorder point.
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots)
SELECT
    i.product_id,
    p.product_name,
    p.family,
    CAST(count(*) AS BIGINT) AS snapshots,
    round(100 * CAST(sum(i.below_reorder_flag) AS DOUBLE) / count(*), 1) AS pct_below_reorder
FROM snap i
JOIN products p ON p.product_id = i.product_id
GROUP BY i.product_id, p.product_name, p.family
ORDER BY pct_below_reorder DESC, i.product_id
LIMIT 5
