-- Perfect-order rate per supplier.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    po.supplier_id,
    s.supplier_name,
    CAST(count(*) AS BIGINT) AS pos,
    CAST(sum(CASE WHEN po.on_time_flag = 1 AND po.qty_received >= po.qty_ordered
                   AND po.qty_rejected = 0 THEN 1 ELSE 0 END) AS BIGINT) AS perfect_pos,
    round(100 * CAST(sum(CASE WHEN po.on_time_flag = 1 AND po.qty_received >= po.qty_ordered
                              AND po.qty_rejected = 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*), 1)
        AS perfect_order_pct
FROM cur po
JOIN suppliers s ON s.supplier_id = po.supplier_id
GROUP BY po.supplier_id, s.supplier_name
ORDER BY perfect_order_pct, po.supplier_id
