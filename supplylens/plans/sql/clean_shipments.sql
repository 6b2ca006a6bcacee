-- Each shipment once, all columns unchanged.
SELECT DISTINCT * FROM shipments
