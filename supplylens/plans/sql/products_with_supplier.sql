-- Each product with its primary supplier's attributes.
SELECT p.product_id, p.product_name, p.family, s.supplier_id, s.supplier_name,
       s.reliability_score, s.promised_lead_days, s.defect_rate
FROM products p
JOIN suppliers s ON s.supplier_id = p.primary_supplier_id
