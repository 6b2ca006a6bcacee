-- Shipping modes and markets whose late rate reaches 50%.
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
), rates AS (
    SELECT 'shipping_mode' AS dimension, shipping_mode AS value, avg(late_delivery_risk) * 100 AS late_pct
    FROM lines WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
    UNION ALL
    SELECT 'market', market, avg(late_delivery_risk) * 100
    FROM lines WHERE market IS NOT NULL GROUP BY market
)
SELECT dimension, value, late_pct, late_pct >= 50 AS is_alert FROM rates
