-- The six largest departments by sales, in millions.
WITH lines AS (
    SELECT *
    FROM (
        SELECT DISTINCT order_item_id, order_id, shipping_mode, delivery_status, late_delivery_risk,
               days_for_shipping_real, days_for_shipment_scheduled, department_name, market,
               customer_segment, sales, order_profit_per_order,
               try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') AS order_date
        FROM order_lines
    )
    WHERE order_date IS NOT NULL
), dept AS (
    SELECT department_name AS department, coalesce(CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total
    FROM lines WHERE department_name IS NOT NULL GROUP BY department_name
    ORDER BY total DESC, department LIMIT 6
)
SELECT department, total / 1e6 AS sales_millions FROM dept ORDER BY sales_millions, department
