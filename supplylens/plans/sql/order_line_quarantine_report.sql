-- Distinct order lines whose order date does not parse, per raw date text.
WITH lines AS (
    SELECT DISTINCT order_item_id, order_id, order_date_text FROM order_lines
)
SELECT
    order_date_text,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    min(order_item_id) AS first_order_item_id
FROM lines
WHERE try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') IS NULL
GROUP BY order_date_text
ORDER BY lines DESC, order_date_text NULLS FIRST
