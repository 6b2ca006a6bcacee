-- Lines per delivery status and share of all lines.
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
SELECT delivery_status,
       CAST(count(*) AS BIGINT) AS orders,
       round_even(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM lines) * 100, 1) AS share_pct
FROM lines
WHERE delivery_status IS NOT NULL
GROUP BY delivery_status
ORDER BY orders DESC, delivery_status
