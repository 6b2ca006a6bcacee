-- Cost of each shipment's units, first in first out per warehouse and product.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
),
received AS (
    SELECT *, sum(units) OVER (PARTITION BY warehouse_id, product_id ORDER BY actual_receipt_date, po_id) AS stop
    FROM (SELECT *, coalesce(qty_received, 0) - coalesce(qty_rejected, 0) AS units FROM cur)
    WHERE units > 0 AND warehouse_id IS NOT NULL AND actual_receipt_date IS NOT NULL
),
ships AS (SELECT DISTINCT shipment_id, warehouse_id, product_id, ship_date, qty, revenue FROM shipments),
shipped AS (
    SELECT *, sum(qty) OVER (PARTITION BY warehouse_id, product_id ORDER BY ship_date, shipment_id) AS stop
    FROM ships
    WHERE qty > 0
),
costed AS (
    SELECT s.shipment_id,
           sum(least(s.stop, r.stop) - greatest(s.stop - s.qty, r.stop - r.units)) AS qty,
           sum((least(s.stop, r.stop) - greatest(s.stop - s.qty, r.stop - r.units)) * r.unit_cost) AS cost
    FROM shipped s
    JOIN received r
      ON r.warehouse_id = s.warehouse_id AND r.product_id = s.product_id
     AND r.stop > s.stop - s.qty AND r.stop - r.units < s.stop
    GROUP BY s.shipment_id
)
SELECT s.shipment_id,
       CAST(coalesce(c.qty, 0) AS BIGINT) AS costed_qty,
       CAST(coalesce(c.cost, 0) AS DECIMAL(38, 3)) AS fifo_cost,
       CAST(CASE WHEN coalesce(c.qty, 0) = s.qty THEN s.revenue - coalesce(c.cost, 0) END AS DECIMAL(38, 3)) AS margin
FROM ships s
LEFT JOIN costed c ON c.shipment_id = s.shipment_id
