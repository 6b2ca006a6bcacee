-- Days within which 85 % of the lines of each mode and market arrive.
WITH lines AS (
    SELECT *
    FROM (
        SELECT DISTINCT order_item_id, shipping_mode, market, late_delivery_risk,
               days_for_shipping_real AS days, days_for_shipment_scheduled AS scheduled,
               try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') AS order_date
        FROM order_lines
    )
    WHERE order_date IS NOT NULL
)
SELECT shipping_mode, market,
       CAST(count(*) AS BIGINT) AS lines,
       avg(scheduled) AS avg_scheduled_days,
       100 * avg(late_delivery_risk) AS late_pct,
       CAST(ceil(list_sort(list(days))[CAST((count(*) * 85 + 99) // 100 AS BIGINT)]) AS INTEGER) AS window_days
FROM lines
WHERE days IS NOT NULL
GROUP BY shipping_mode, market
