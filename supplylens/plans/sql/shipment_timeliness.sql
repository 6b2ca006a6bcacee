-- Effective delivery date, on-time flag and transit days of each shipment.
WITH ships AS (SELECT DISTINCT * FROM shipments), eff AS (
    SELECT shipment_id, ship_date, requested_date,
           CASE WHEN delivered_date < ship_date + 1 THEN CAST(ship_date + 1 AS DATE)
                ELSE delivered_date END AS effective_delivered_date
    FROM ships
)
SELECT shipment_id, effective_delivered_date,
       CAST(CASE WHEN effective_delivered_date IS NULL THEN NULL
                 WHEN effective_delivered_date <= requested_date THEN 1 ELSE 0 END AS INTEGER) AS on_time_flag,
       CAST(effective_delivered_date - ship_date AS INTEGER) AS transit_days
FROM eff
