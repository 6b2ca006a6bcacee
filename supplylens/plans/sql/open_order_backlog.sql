-- Open and overdue orders per supplier at every month end.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
),
ends AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                        INTERVAL 1 MONTH)) AS m FROM cur)
)
SELECT month_end, supplier_id,
       CAST(count(*) AS BIGINT) AS open_pos,
       CAST(sum(qty_ordered) AS BIGINT) AS open_units,
       CAST(sum(qty_ordered * unit_cost) AS DECIMAL(38, 3)) AS open_value,
       CAST(count(*) FILTER (promised_date <= month_end) AS BIGINT) AS overdue_pos,
       CAST(month_end - min(order_date) AS INTEGER) AS oldest_days
FROM ends
JOIN cur ON order_date <= month_end AND (actual_receipt_date > month_end OR actual_receipt_date IS NULL)
GROUP BY month_end, supplier_id
