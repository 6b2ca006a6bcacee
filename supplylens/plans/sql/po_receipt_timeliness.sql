-- On-time flag and signed days late of each current order, from its dates.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT po_id,
       CAST(CASE WHEN actual_receipt_date IS NULL OR promised_date IS NULL THEN NULL
                 WHEN actual_receipt_date <= promised_date THEN 1 ELSE 0 END AS INTEGER) AS on_time_flag,
       CAST(actual_receipt_date - promised_date AS INTEGER) AS days_late
FROM cur
