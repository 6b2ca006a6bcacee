-- Every dashboard card and view over all valid lines, as long rows.
WITH lines AS (
    SELECT *, strftime(order_date, '%Y-%m') AS ym, CAST(year(order_date) AS VARCHAR) AS yr
    FROM (
        SELECT DISTINCT order_item_id, order_id, shipping_mode, late_delivery_risk,
               days_for_shipping_real, days_for_shipment_scheduled, department_name, market,
               sales, order_profit_per_order,
               try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') AS order_date
        FROM order_lines
    )
    WHERE order_date IS NOT NULL
),
cards AS (
    SELECT CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / NULLIF(count(*), 0) AS late_rate,
           CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE) AS total_sales, CAST(sum(CAST(order_profit_per_order AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
           CAST(count(DISTINCT order_id) AS DOUBLE) AS total_orders
    FROM lines
)
SELECT 'cards' AS view, 'all' AS label, 'late_rate' AS metric, late_rate AS value FROM cards
UNION ALL SELECT 'cards', 'all', 'total_sales', total_sales FROM cards
UNION ALL SELECT 'cards', 'all', 'total_profit', total_profit FROM cards
UNION ALL SELECT 'cards', 'all', 'total_orders', total_orders FROM cards
UNION ALL
SELECT 'mode', coalesce(shipping_mode, '(blank)'), 'late_rate',
       CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*)
FROM lines GROUP BY shipping_mode
UNION ALL
SELECT 'promise_gap', coalesce(shipping_mode, '(blank)'), 'avg_scheduled_days', avg(days_for_shipment_scheduled)
FROM lines GROUP BY shipping_mode
UNION ALL
SELECT 'promise_gap', coalesce(shipping_mode, '(blank)'), 'avg_actual_days', avg(days_for_shipping_real)
FROM lines GROUP BY shipping_mode
UNION ALL
SELECT 'market', coalesce(market, '(blank)'), 'late_rate',
       CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*)
FROM lines GROUP BY market
UNION ALL
SELECT 'department', coalesce(department_name, '(blank)'), 'total_sales', CAST(sum(CAST(sales AS DECIMAL(38, 6))) AS DOUBLE)
FROM lines GROUP BY department_name
UNION ALL
SELECT 'trend_month', ym, 'late_rate', CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*)
FROM lines GROUP BY ym
UNION ALL
SELECT 'trend_year', yr, 'late_rate', CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*)
FROM lines GROUP BY yr
