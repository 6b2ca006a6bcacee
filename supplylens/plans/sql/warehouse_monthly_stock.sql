-- Stock position per warehouse and month end.
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots), f AS (
    SELECT i.*, CASE WHEN i.on_hand_qty < 0 THEN 0 ELSE i.on_hand_qty END AS fl, p.unit_cost
    FROM snap i
    JOIN products p ON p.product_id = i.product_id
)
SELECT
    f.warehouse_id,
    w.warehouse_name,
    f.date_key,
    CAST(count(*) AS BIGINT) AS snapshots,
    CAST(round_even(sum(CAST(f.fl AS DECIMAL(20, 0)) * f.unit_cost), 2) AS DECIMAL(38, 2)) AS stock_value,
    CAST(sum(f.units_sold_month) AS BIGINT) AS units_sold,
    CAST(count(*) FILTER (WHERE f.fl < f.reorder_point) AS BIGINT) AS below_reorder,
    CAST(count(*) FILTER (WHERE f.fl = 0) AS BIGINT) AS stockouts
FROM f
JOIN warehouses w ON w.warehouse_id = f.warehouse_id
GROUP BY f.warehouse_id, w.warehouse_name, f.date_key
ORDER BY 1, 3
