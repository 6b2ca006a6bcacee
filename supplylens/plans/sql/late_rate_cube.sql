-- Late rate for every slicer combination with all subtotals.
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
    CAST(GROUPING(market, shipping_mode, order_year, customer_segment) AS INTEGER) AS rolled_up,
    market, shipping_mode, order_year, customer_segment,
    CAST(count(*) AS BIGINT) AS lines,
    CAST(coalesce(sum(late_delivery_risk), 0) AS BIGINT) AS late_lines,
    CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) / count(*) AS late_rate
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM lines)
GROUP BY CUBE (market, shipping_mode, order_year, customer_segment)
