-- Month end x product x warehouse grid for 2023-2025, marked where a snapshot exists.
WITH months AS (
    SELECT CAST(strftime(last_day(m), '%Y%m%d') AS BIGINT) AS date_key
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
),
present AS (SELECT DISTINCT date_key, product_id, warehouse_id FROM inventory_snapshots)
SELECT m.date_key, p.product_id, w.warehouse_id,
       (x.date_key IS NOT NULL) AS has_snapshot
FROM months m
CROSS JOIN products p
CROSS JOIN warehouses w
LEFT JOIN present x
  ON x.date_key = m.date_key AND x.product_id = p.product_id AND x.warehouse_id = w.warehouse_id
