-- Reorder point of each product by family.
SELECT product_id, family,
       CAST(CASE WHEN family = 'Fasteners' THEN 800 ELSE 300 END AS BIGINT) AS reorder_point
FROM products
