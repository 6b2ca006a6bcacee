-- The two cheapest on-time suppliers of each product.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
),
known AS (SELECT cur.*, supplier_name FROM cur JOIN suppliers USING (supplier_id)),
good AS (
    SELECT supplier_id, round_even(100 * avg(on_time_flag), 1) AS on_time_pct
    FROM known
    GROUP BY supplier_id
    HAVING round_even(100 * avg(on_time_flag), 1) >= 85
),
priced AS (
    SELECT product_id, supplier_id, supplier_name, on_time_pct, CAST(sum(qty_ordered) AS BIGINT) AS units,
           CAST(sum(qty_ordered * unit_cost) + coalesce(sum(freight_cost), 0) AS DOUBLE) / sum(qty_ordered) AS landed_unit_cost
    FROM known
    JOIN good USING (supplier_id)
    GROUP BY ALL
    HAVING sum(qty_ordered) <> 0
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY landed_unit_cost, supplier_id) AS INTEGER) AS choice,
       supplier_id, supplier_name, on_time_pct, units, landed_unit_cost
FROM priced
QUALIFY choice <= 2
