-- Inbound on-time rate per year and quarter, ties to even.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
)
SELECT
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(quarter(order_date) AS INTEGER) AS quarter,
    round_even(avg(on_time_flag) * 100, 1) AS on_time_pct
FROM cur
GROUP BY 1, 2
ORDER BY 1, 2
