-- The nine dashboard measures over all valid lines, unrounded.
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
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
    CAST(coalesce(sum(late_delivery_risk), 0) AS BIGINT) AS late_orders,
    CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / NULLIF(count(*), 0) AS late_rate,
    1 - CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / NULLIF(count(*), 0) AS on_time_rate,
    CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE) AS total_sales,
    CAST(sum(CAST(order_profit_per_order AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
    avg(days_for_shipping_real - days_for_shipment_scheduled) AS avg_days_over_schedule,
    avg(days_for_shipping_real) AS avg_actual_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_days
FROM lines
