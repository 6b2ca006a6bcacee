-- Late rate per order month and per order year.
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
SELECT 'month' AS grain, strftime(order_date, '%Y-%m') AS period,
       CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*) AS late_rate
FROM lines GROUP BY 2
UNION ALL
SELECT 'year', CAST(year(order_date) AS VARCHAR),
       CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*)
FROM lines GROUP BY 2
ORDER BY 1, 2
