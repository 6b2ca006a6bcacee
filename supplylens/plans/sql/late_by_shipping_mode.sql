-- Late rate and mean actual days per shipping mode.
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
SELECT shipping_mode,
       CAST(count(late_delivery_risk) AS BIGINT) AS orders,
       round_even(avg(late_delivery_risk) * 100, 1) AS late_pct,
       round_even(avg(days_for_shipping_real), 2) AS avg_actual_days
FROM lines
WHERE shipping_mode IS NOT NULL
GROUP BY shipping_mode
ORDER BY late_pct DESC NULLS LAST, shipping_mode
