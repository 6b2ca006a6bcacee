-- Extra freight and punctuality of each carrier against the product's cheapest one.
WITH ships AS (
    SELECT DISTINCT shipment_id, product_id, lower(trim(carrier, E' \t\n\v\f\r\u00a0')) AS carrier, qty, freight_cost, on_time_flag
    FROM shipments
    WHERE freight_cost IS NOT NULL
),
per_carrier AS (
    SELECT product_id, carrier, CAST(count(*) AS BIGINT) AS shipments, CAST(sum(qty) AS BIGINT) AS units,
           CAST(sum(freight_cost) AS DOUBLE) AS freight,
           CAST(sum(freight_cost) AS DOUBLE) / sum(qty) AS freight_per_unit,
           round(100 * avg(on_time_flag), 1) AS on_time_pct
    FROM ships
    WHERE carrier <> ''
    GROUP BY product_id, carrier
    HAVING sum(qty) > 0
),
cheapest AS (
    SELECT * FROM per_carrier
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY freight_per_unit, carrier) = 1
)
SELECT p.product_id, p.carrier, p.shipments, p.units, p.freight_per_unit, p.on_time_pct,
       round(p.freight - p.units * c.freight_per_unit, 2) AS extra_freight,
       round(p.on_time_pct - c.on_time_pct, 1) AS on_time_gain
FROM per_carrier p
JOIN cheapest c USING (product_id)
