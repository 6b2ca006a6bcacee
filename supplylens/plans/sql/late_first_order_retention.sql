-- Customers who order again within 90 days, by month and lateness of their first order.
WITH lines AS (
    SELECT *
    FROM (
        SELECT DISTINCT order_item_id, customer_id, order_id, late_delivery_risk,
               try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') AS order_date
        FROM order_lines
    )
    WHERE order_date IS NOT NULL
),
orders AS (
    SELECT customer_id, order_id, CAST(min(order_date) AS DATE) AS day,
           coalesce(bool_or(late_delivery_risk = 1), false) AS late
    FROM lines
    GROUP BY customer_id, order_id
),
first AS (
    SELECT * FROM orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day, order_id) = 1
),
customers AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM orders o
        WHERE o.customer_id = f.customer_id AND o.order_id <> f.order_id AND o.day <= f.day + 90
    ) AS returned
    FROM first f
    WHERE f.day + 90 <= (SELECT CAST(max(order_date) AS DATE) FROM lines)
)
SELECT strftime(day, '%Y-%m') AS cohort_month, late AS first_order_late,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (returned) AS BIGINT) AS returned,
       CAST(count(*) FILTER (returned) AS DOUBLE) / count(*) AS return_rate
FROM customers
GROUP BY ALL
