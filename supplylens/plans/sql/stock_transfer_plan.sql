-- Surplus units handed to shortage units per date and product, largest first.
WITH stock AS (
    SELECT date_key, warehouse_id, product_id, greatest(max(on_hand_qty), 0) AS stock, max(reorder_point) AS point
    FROM inventory_snapshots
    GROUP BY ALL
    HAVING max(on_hand_qty) IS NOT NULL
),
giver AS (
    SELECT *, stock - point AS units,
           sum(stock - point) OVER (PARTITION BY date_key, product_id ORDER BY stock - point DESC, warehouse_id) AS stop
    FROM stock
    WHERE stock > point
),
taker AS (
    SELECT *, point - stock AS units,
           sum(point - stock) OVER (PARTITION BY date_key, product_id ORDER BY point - stock DESC, warehouse_id) AS stop
    FROM stock
    WHERE stock < point
)
SELECT g.date_key, g.product_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       CAST(least(g.stop, t.stop) - greatest(g.stop - g.units, t.stop - t.units) AS BIGINT) AS qty
FROM giver g
JOIN taker t
  ON t.date_key = g.date_key AND t.product_id = g.product_id
 AND t.stop > g.stop - g.units AND t.stop - t.units < g.stop
