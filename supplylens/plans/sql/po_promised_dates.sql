-- Promised date of each current order from its supplier's lead time.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT po.po_id, po.supplier_id, po.order_date, s.promised_lead_days,
       CAST(po.order_date + s.promised_lead_days AS DATE) AS derived_promised_date
FROM cur po
JOIN suppliers s ON s.supplier_id = po.supplier_id
