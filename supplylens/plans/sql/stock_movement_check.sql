-- Month-end stock against the stock one month earlier plus receipts minus shipments.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
),
booked AS (
    SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS month, date_key, warehouse_id, product_id,
           max(on_hand_qty) AS qty
    FROM inventory_snapshots
    GROUP BY ALL
),
received AS (
    SELECT warehouse_id, product_id, last_day(actual_receipt_date) AS month,
           sum(coalesce(qty_received, 0) - coalesce(qty_rejected, 0)) AS qty
    FROM cur
    GROUP BY ALL
),
shipped AS (
    SELECT warehouse_id, product_id, last_day(ship_date) AS month, sum(qty) AS qty
    FROM (SELECT DISTINCT shipment_id, warehouse_id, product_id, ship_date, qty FROM shipments)
    GROUP BY ALL
)
SELECT c.date_key, c.warehouse_id, c.product_id, o.qty AS opening_qty,
       CAST(coalesce(r.qty, 0) AS BIGINT) AS received_qty,
       CAST(coalesce(s.qty, 0) AS BIGINT) AS shipped_qty,
       c.qty AS closing_qty,
       CAST(c.qty - (o.qty + coalesce(r.qty, 0) - coalesce(s.qty, 0)) AS BIGINT) AS unexplained_qty
FROM booked c
JOIN booked o
  ON o.warehouse_id = c.warehouse_id AND o.product_id = c.product_id
 AND o.month = last_day(c.month - INTERVAL 1 MONTH) AND c.month = last_day(c.month)
LEFT JOIN received r ON r.warehouse_id = c.warehouse_id AND r.product_id = c.product_id AND r.month = c.month
LEFT JOIN shipped s ON s.warehouse_id = c.warehouse_id AND s.product_id = c.product_id AND s.month = c.month
