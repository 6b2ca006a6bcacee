-- Suppliers merged by name; means of known flags, sums with NULL as 0, ties to even.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    s.supplier_name,
    CAST(count(po.po_id) AS BIGINT) AS pos,
    round_even(avg(po.on_time_flag) * 100, 1) AS on_time_pct,
    round_even(CAST(coalesce(sum(po.qty_received), 0) AS DOUBLE)
               / NULLIF(coalesce(sum(po.qty_ordered), 0), 0) * 100, 1) AS fill_rate_pct,
    round_even(CAST(coalesce(sum(po.qty_rejected), 0) AS DOUBLE)
               / NULLIF(coalesce(sum(po.qty_received), 0), 0) * 100, 2) AS reject_pct
FROM cur po
JOIN suppliers s ON s.supplier_id = po.supplier_id
WHERE s.supplier_name IS NOT NULL
GROUP BY s.supplier_name
ORDER BY on_time_pct DESC NULLS LAST, s.supplier_name
