-- Perfect flag of each current order.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT po_id,
       CAST(CASE WHEN on_time_flag = 1 AND qty_received >= qty_ordered AND qty_rejected = 0
                 THEN 1 ELSE 0 END AS INTEGER) AS perfect
FROM cur
