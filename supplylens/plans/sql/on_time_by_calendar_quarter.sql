-- Inbound on-time rate per year and quarter of the calendar day an order was placed on.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(quarter(order_date) AS INTEGER) AS quarter,
    CAST(count(*) AS BIGINT) AS pos,
    round(100 * CAST(coalesce(sum(on_time_flag), 0) AS DOUBLE) / count(*), 1) AS on_time_pct
FROM cur
WHERE order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
