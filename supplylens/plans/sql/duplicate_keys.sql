-- Key values held by two or more rows, per keyed table.
SELECT 'suppliers' AS tbl, supplier_id AS key_value, CAST(count(*) AS BIGINT) AS copies
FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'warehouses', warehouse_id, count(*)
FROM warehouses WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL
SELECT 'products', product_id, count(*)
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_orders', po_id, count(*)
FROM purchase_orders WHERE po_id IS NOT NULL GROUP BY po_id HAVING count(*) > 1
UNION ALL
SELECT 'shipments', shipment_id, count(*)
FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines', order_item_id, count(*)
FROM order_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
