-- Suppliers by name against the 85% on-time target.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
), ranked AS (
    SELECT s.supplier_name, round_even(avg(po.on_time_flag) * 100, 1) AS on_time_pct
    FROM cur po
    JOIN suppliers s ON s.supplier_id = po.supplier_id
    WHERE s.supplier_name IS NOT NULL
    GROUP BY s.supplier_name
)
SELECT supplier_name, on_time_pct, on_time_pct >= 85 AS meets_target
FROM ranked
