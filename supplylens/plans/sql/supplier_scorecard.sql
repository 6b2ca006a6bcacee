-- Supplier scorecard over current orders, rounding half away from zero.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    po.supplier_id,
    s.supplier_name,
    s.country,
    CAST(count(*) AS BIGINT) AS pos,
    round(100 * CAST(coalesce(sum(po.on_time_flag), 0) AS DOUBLE) / count(*), 1) AS on_time_pct,
    round(avg(CASE WHEN po.days_late > 0 THEN po.days_late END), 1) AS avg_days_late_when_late,
    round(100 * CAST(sum(po.qty_received) AS DOUBLE) / NULLIF(sum(po.qty_ordered), 0), 1) AS fill_rate_pct,
    round(100 * CAST(sum(po.qty_rejected) AS DOUBLE) / NULLIF(sum(po.qty_received), 0), 2) AS reject_pct
FROM cur po
JOIN suppliers s ON s.supplier_id = po.supplier_id
GROUP BY po.supplier_id, s.supplier_name, s.country
ORDER BY on_time_pct, po.supplier_id
