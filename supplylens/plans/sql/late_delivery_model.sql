-- Late risk of the lines of the last three order months, from smoothed late
-- rates of earlier lines: mode, then mode x scheduled days, then x market,
-- then x product, each shrunk toward the level above by 20 pseudo-lines; a
-- line takes the finest level it matches (NULL matching NULL), else the
-- overall rate. Rounded to 4 decimals, ties to even.
WITH lines AS (
    SELECT *
    FROM (
        SELECT DISTINCT order_item_id, order_date_text, order_id, late_delivery_risk,
               shipping_mode, days_for_shipment_scheduled, market, product_card_id,
               try_strptime(trim(order_date_text), '%m/%d/%Y %H:%M') AS order_date
        FROM order_lines
    )
    WHERE order_date IS NOT NULL
), b AS (
    SELECT date_trunc('month', max(order_date)) - INTERVAL 2 MONTH AS start FROM lines
), hist AS (
    SELECT l.* FROM lines l, b WHERE l.order_date < b.start AND l.late_delivery_risk IS NOT NULL
), new AS (
    SELECT l.* FROM lines l, b WHERE l.order_date >= b.start
), o AS (
    SELECT avg(CAST(late_delivery_risk AS DOUBLE)) AS overall FROM hist
), f AS (
    SELECT shipping_mode AS m, days_for_shipment_scheduled AS s, market AS k, product_card_id AS p,
           sum(CAST(late_delivery_risk AS DOUBLE)) AS late, count(*) AS n
    FROM hist
    GROUP BY 1, 2, 3, 4
), l1 AS (
    SELECT f.m, (sum(f.late) + 20.0::DOUBLE * max(o.overall)) / (sum(f.n) + 20.0::DOUBLE) AS r
    FROM f, o
    GROUP BY f.m
), l2 AS (
    SELECT f.m, f.s, (sum(f.late) + 20.0::DOUBLE * max(l1.r)) / (sum(f.n) + 20.0::DOUBLE) AS r
    FROM f JOIN l1 ON f.m IS NOT DISTINCT FROM l1.m
    GROUP BY f.m, f.s
), l3 AS (
    SELECT f.m, f.s, f.k, (sum(f.late) + 20.0::DOUBLE * max(l2.r)) / (sum(f.n) + 20.0::DOUBLE) AS r
    FROM f JOIN l2 ON f.m IS NOT DISTINCT FROM l2.m AND f.s IS NOT DISTINCT FROM l2.s
    GROUP BY f.m, f.s, f.k
), l4 AS (
    SELECT f.m, f.s, f.k, f.p,
           (sum(f.late) + 20.0::DOUBLE * max(l3.r)) / (sum(f.n) + 20.0::DOUBLE) AS r
    FROM f JOIN l3 ON f.m IS NOT DISTINCT FROM l3.m AND f.s IS NOT DISTINCT FROM l3.s
                  AND f.k IS NOT DISTINCT FROM l3.k
    GROUP BY f.m, f.s, f.k, f.p
)
SELECT
    n.order_item_id,
    n.order_id,
    n.order_date,
    n.shipping_mode,
    n.days_for_shipment_scheduled,
    n.market,
    n.product_card_id,
    round_even(coalesce(l4.r, l3.r, l2.r, l1.r, o.overall), 4) AS late_risk,
    n.late_delivery_risk
FROM new n
CROSS JOIN o
LEFT JOIN l1 ON n.shipping_mode IS NOT DISTINCT FROM l1.m
LEFT JOIN l2 ON n.shipping_mode IS NOT DISTINCT FROM l2.m
            AND n.days_for_shipment_scheduled IS NOT DISTINCT FROM l2.s
LEFT JOIN l3 ON n.shipping_mode IS NOT DISTINCT FROM l3.m
            AND n.days_for_shipment_scheduled IS NOT DISTINCT FROM l3.s
            AND n.market IS NOT DISTINCT FROM l3.k
LEFT JOIN l4 ON n.shipping_mode IS NOT DISTINCT FROM l4.m
            AND n.days_for_shipment_scheduled IS NOT DISTINCT FROM l4.s
            AND n.market IS NOT DISTINCT FROM l4.k
            AND n.product_card_id IS NOT DISTINCT FROM l4.p
