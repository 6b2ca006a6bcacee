-- Monthly perfect-order, inbound and outbound on-time rates.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
),
inbound AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
           count(*) AS pos,
           round_even(avg(CASE WHEN on_time_flag = 1 AND qty_received >= qty_ordered
                               AND qty_rejected = 0 THEN 1.0 ELSE 0.0 END) * 100, 1) AS perfect_order_pct,
           round_even(avg(on_time_flag) * 100, 1) AS inbound_on_time_pct
    FROM cur GROUP BY 1
),
outbound AS (
    SELECT strftime(ship_date, '%Y-%m') AS month,
           count(*) AS shipments,
           round_even(avg(on_time_flag) * 100, 1) AS outbound_on_time_pct
    FROM (SELECT DISTINCT shipment_id, ship_date, on_time_flag FROM shipments) GROUP BY 1
)
SELECT
    coalesce(i.month, o.month) AS month,
    CAST(coalesce(i.pos, 0) AS BIGINT) AS pos,
    i.perfect_order_pct,
    i.inbound_on_time_pct,
    CAST(coalesce(o.shipments, 0) AS BIGINT) AS shipments,
    o.outbound_on_time_pct
FROM inbound i
FULL OUTER JOIN outbound o ON i.month = o.month
ORDER BY 1
