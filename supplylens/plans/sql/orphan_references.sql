-- Referencing ids with no row in their master table.
SELECT 'products.primary_supplier_id' AS ref, primary_supplier_id AS id, CAST(count(*) AS BIGINT) AS rows
FROM products WHERE primary_supplier_id IS NOT NULL
  AND primary_supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
GROUP BY primary_supplier_id
UNION ALL
SELECT 'purchase_orders.supplier_id', supplier_id, count(*)
FROM purchase_orders WHERE supplier_id IS NOT NULL
  AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
GROUP BY supplier_id
UNION ALL
SELECT 'purchase_orders.product_id', product_id, count(*)
FROM purchase_orders WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'shipments.product_id', product_id, count(*)
FROM shipments WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'inventory_snapshots.product_id', product_id, count(*)
FROM inventory_snapshots WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'purchase_orders.warehouse_id', warehouse_id, count(*)
FROM purchase_orders WHERE warehouse_id IS NOT NULL
  AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
GROUP BY warehouse_id
UNION ALL
SELECT 'shipments.warehouse_id', warehouse_id, count(*)
FROM shipments WHERE warehouse_id IS NOT NULL
  AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
GROUP BY warehouse_id
UNION ALL
SELECT 'inventory_snapshots.warehouse_id', warehouse_id, count(*)
FROM inventory_snapshots WHERE warehouse_id IS NOT NULL
  AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
GROUP BY warehouse_id
