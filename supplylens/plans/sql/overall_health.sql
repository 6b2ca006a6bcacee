-- Headline perfect-order, inbound and outbound on-time rates.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
), ships AS (SELECT DISTINCT shipment_id, on_time_flag FROM shipments)
SELECT
    (SELECT round_even(avg(CASE WHEN on_time_flag = 1 AND qty_received >= qty_ordered
                                 AND qty_rejected = 0 THEN 1.0 ELSE 0.0 END) * 100, 1) FROM cur)
        AS perfect_order_pct,
    (SELECT round_even(avg(on_time_flag) * 100, 1) FROM cur) AS inbound_on_time_pct,
    (SELECT round_even(avg(on_time_flag) * 100, 1) FROM ships) AS outbound_on_time_pct
