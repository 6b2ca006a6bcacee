-- Revenue recomputed from quantity and unit price, and whether it matches the export.
WITH ships AS (SELECT DISTINCT * FROM shipments)
SELECT s.shipment_id, s.product_id,
       CAST(CAST(s.qty AS DECIMAL(20, 0)) * p.unit_price AS DECIMAL(38, 2)) AS revenue,
       CAST(CAST(s.qty AS DECIMAL(20, 0)) * p.unit_price AS DECIMAL(38, 2)) = s.revenue AS matches_stored
FROM ships s
JOIN products p ON p.product_id = s.product_id
