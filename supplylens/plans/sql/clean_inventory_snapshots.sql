-- Distinct snapshots with a flag for rows that obey the snapshot rules.
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots),
f AS (
    SELECT *,
           try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d,
           CASE WHEN on_hand_qty < 0 THEN 0 ELSE on_hand_qty END AS fl
    FROM snap
)
SELECT date_key, warehouse_id, product_id, on_hand_qty, reorder_point, in_transit_qty,
       units_sold_month, below_reorder_flag, stockout_flag, inventory_value,
       coalesce(d IS NOT NULL AND last_day(d) = d AND fl IS NOT NULL
                AND below_reorder_flag = CASE WHEN fl < reorder_point THEN 1 ELSE 0 END
                AND stockout_flag = CASE WHEN fl = 0 THEN 1 ELSE 0 END, false) AS is_valid
FROM f
