-- Floored on-hand and recomputed flags of each distinct snapshot.
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots), f AS (
    SELECT *, CASE WHEN on_hand_qty < 0 THEN 0 ELSE on_hand_qty END AS on_hand FROM snap
)
SELECT date_key, warehouse_id, product_id, on_hand,
       CAST(CASE WHEN on_hand IS NULL THEN NULL WHEN on_hand < reorder_point THEN 1 ELSE 0 END AS INTEGER)
           AS below_reorder_flag,
       CAST(CASE WHEN on_hand IS NULL THEN NULL WHEN on_hand = 0 THEN 1 ELSE 0 END AS INTEGER)
           AS stockout_flag
FROM f
