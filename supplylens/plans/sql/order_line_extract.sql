-- The typed dashboard extract: one row per order item with a parseable order date.
WITH lines AS (
    SELECT *
    FROM (
        SELECT DISTINCT order_item_id, order_id, payment_type, shipping_mode, delivery_status,
               late_delivery_risk, days_for_shipping_real, days_for_shipment_scheduled,
               category_name, department_name, market, order_region, order_country,
               customer_segment, order_item_quantity, sales, order_profit_per_order,
               product_name, product_price,
               try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') AS order_date
        FROM order_lines
    )
    WHERE order_date IS NOT NULL
)
SELECT order_item_id, order_id, order_date, payment_type, shipping_mode, delivery_status,
       late_delivery_risk AS is_late, days_for_shipping_real AS actual_days,
       days_for_shipment_scheduled AS scheduled_days, category_name AS category,
       department_name AS department, market, order_region AS region, order_country AS country,
       customer_segment, order_item_quantity AS quantity, sales, order_profit_per_order AS profit,
       product_name AS product, product_price,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       strftime(order_date, '%Y-%m') AS order_year_month,
       days_for_shipping_real - days_for_shipment_scheduled AS days_over_schedule
FROM lines
