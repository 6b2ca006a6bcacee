-- Per supplier and order quarter: mean actual lead days of received current
-- orders against the promised lead days, and the change from the previous
-- quarter with received orders, ties to even.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
), per_quarter AS (
    SELECT
        supplier_id,
        CAST(year(order_date) AS INTEGER) AS year,
        CAST(quarter(order_date) AS INTEGER) AS quarter,
        count(*) AS received_orders,
        avg(date_diff('day', order_date, actual_receipt_date)) AS lead
    FROM cur
    WHERE actual_receipt_date IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2, 3
), drift AS (
    SELECT q.*, s.supplier_name, s.promised_lead_days, q.lead - s.promised_lead_days AS d
    FROM per_quarter q
    JOIN suppliers s ON s.supplier_id = q.supplier_id
)
SELECT
    supplier_id,
    supplier_name,
    year,
    quarter,
    received_orders,
    promised_lead_days,
    round_even(lead, 2) AS mean_lead_days,
    round_even(d, 2) AS drift_days,
    round_even(d - lag(d) OVER (PARTITION BY supplier_id ORDER BY year, quarter), 2) AS drift_change
FROM drift
ORDER BY supplier_id, year, quarter
