-- Share of current orders that are on time, complete and free of rejects.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    round(100 * CAST(sum(CASE WHEN on_time_flag = 1 AND qty_received >= qty_ordered
                                   AND qty_rejected = 0 THEN 1 ELSE 0 END) AS DOUBLE)
          / NULLIF(count(*), 0), 1) AS perfect_order_pct,
    CAST(count(*) AS BIGINT) AS total_pos
FROM cur
