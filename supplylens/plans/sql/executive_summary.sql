-- The one-page delivery summary as long rows.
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
),
modes AS (
    SELECT shipping_mode AS label, avg(days_for_shipment_scheduled) AS sched,
           avg(days_for_shipping_real) AS actual, avg(late_delivery_risk) * 100 AS late
    FROM lines WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
),
top_dept AS (
    SELECT department_name AS label, coalesce(CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE), 0) / 1e6 AS millions
    FROM lines WHERE department_name IS NOT NULL GROUP BY department_name
    ORDER BY millions DESC, label LIMIT 6
)
SELECT 'overall' AS panel, 'all' AS label, 'late_pct' AS metric,
       CAST(avg(late_delivery_risk) * 100 AS DOUBLE) AS value FROM lines
UNION ALL SELECT 'schedule', label, 'avg_scheduled_days', sched FROM modes
UNION ALL SELECT 'schedule', label, 'avg_actual_days', actual FROM modes
UNION ALL SELECT 'late_by_mode', label, 'late_pct', late FROM modes
UNION ALL
SELECT 'late_by_market', market, 'late_pct', avg(late_delivery_risk) * 100
FROM lines WHERE market IS NOT NULL GROUP BY market
UNION ALL SELECT 'top_departments', label, 'sales_millions', millions FROM top_dept
ORDER BY panel, label, metric
