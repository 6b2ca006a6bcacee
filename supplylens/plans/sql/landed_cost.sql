-- Goods cost, freight cost and freight share per supplier.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    po.supplier_id,
    s.supplier_name,
    round(CAST(sum(po.qty_ordered * po.unit_cost) AS DOUBLE), 0) AS goods_cost,
    round(CAST(sum(po.freight_cost) AS DOUBLE), 0) AS freight_cost,
    round(100 * CAST(sum(po.freight_cost) AS DOUBLE)
          / NULLIF(CAST(sum(po.qty_ordered * po.unit_cost) AS DOUBLE), 0), 1) AS freight_pct_of_goods
FROM cur po
JOIN suppliers s ON s.supplier_id = po.supplier_id
GROUP BY po.supplier_id, s.supplier_name
ORDER BY freight_pct_of_goods DESC NULLS LAST, po.supplier_id
