-- The four dashboard cards.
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
SELECT
    CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / NULLIF(count(*), 0) AS late_rate,
    CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE) AS total_sales,
    CAST(sum(CAST(order_profit_per_order AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM lines
