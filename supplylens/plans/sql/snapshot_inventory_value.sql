-- Each distinct snapshot valued at unit cost from floored on-hand, ties to even.
WITH snap AS (SELECT DISTINCT * FROM inventory_snapshots)
SELECT i.date_key, i.warehouse_id, i.product_id,
       CAST(round_even(CAST(CASE WHEN i.on_hand_qty < 0 THEN 0 ELSE i.on_hand_qty END AS DECIMAL(20, 0))
                       * p.unit_cost, 2) AS DECIMAL(38, 2)) AS inventory_value
FROM snap i
JOIN products p ON p.product_id = i.product_id
