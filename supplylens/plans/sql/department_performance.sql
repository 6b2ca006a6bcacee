-- Sales, profit and late rate of the ten largest departments.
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
)
SELECT department_name AS department,
       round_even(coalesce(CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE), 0), 0) AS sales,
       round_even(coalesce(CAST(sum(CAST(order_profit_per_order AS DECIMAL(38, 6))) AS DOUBLE), 0), 0) AS profit,
       round_even(avg(late_delivery_risk) * 100, 1) AS late_pct
FROM lines
WHERE department_name IS NOT NULL
GROUP BY department_name
ORDER BY sales DESC, department
LIMIT 10
