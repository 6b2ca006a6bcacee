-- Shortages at which a supplier's order for the same place and product was overdue.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
), stock AS (
    SELECT date_key, warehouse_id, product_id, greatest(max(on_hand_qty), 0) AS stock, max(reorder_point) AS point
    FROM inventory_snapshots
    GROUP BY ALL
    HAVING max(on_hand_qty) IS NOT NULL
),
short AS (
    SELECT *, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day
    FROM stock
    WHERE stock < point
),
met AS (
    SELECT po_id, supplier_id, qty_ordered, day, s.warehouse_id, s.product_id, stock, point
    FROM cur c
    JOIN short s
      ON s.warehouse_id = c.warehouse_id AND s.product_id = c.product_id
     AND c.promised_date <= s.day AND (c.actual_receipt_date > s.day OR c.actual_receipt_date IS NULL)
),
per_shortage AS (
    SELECT supplier_id, day, warehouse_id, product_id, max(stock) + sum(qty_ordered) >= max(point) AS preventable
    FROM met
    GROUP BY supplier_id, day, warehouse_id, product_id
)
SELECT p.supplier_id,
       CAST(count(*) AS BIGINT) AS shortages,
       CAST(count(*) FILTER (preventable) AS BIGINT) AS preventable,
       CAST((SELECT count(DISTINCT po_id) FROM met WHERE met.supplier_id = p.supplier_id) AS BIGINT) AS overdue_pos
FROM per_shortage p
GROUP BY p.supplier_id
