-- Safety stock per product and warehouse at a 95% service level
-- (z = 1.6448536269514715): z x sqrt(L sd^2 + d^2 sL^2), with monthly demand
-- mean d and spread sd from snapshots, and lead time L, sL in months of
-- 30.4375 days from the primary supplier's received orders, else its promise.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
), snap AS (
    SELECT DISTINCT * FROM inventory_snapshots
), lead_stats AS (
    SELECT
        supplier_id,
        avg(date_diff('day', order_date, actual_receipt_date)) AS m,
        stddev_samp(date_diff('day', order_date, actual_receipt_date)) AS sd
    FROM cur
    GROUP BY supplier_id
), lead AS (
    SELECT
        s.supplier_id,
        coalesce(l.m, CAST(s.promised_lead_days AS DOUBLE)) AS lead,
        CASE WHEN l.m IS NOT NULL THEN coalesce(l.sd, 0.0::DOUBLE)
             WHEN s.promised_lead_days IS NOT NULL THEN 0.0::DOUBLE END AS lead_sd
    FROM suppliers s
    LEFT JOIN lead_stats l ON l.supplier_id = s.supplier_id
), latest AS (
    SELECT product_id, warehouse_id, reorder_point,
           row_number() OVER (PARTITION BY product_id, warehouse_id
                              ORDER BY date_key DESC, reorder_point DESC NULLS LAST) AS rn
    FROM snap
), demand AS (
    SELECT
        product_id, warehouse_id,
        count(units_sold_month) AS demand_months,
        avg(units_sold_month) AS d,
        stddev_samp(units_sold_month) AS sd
    FROM snap
    GROUP BY product_id, warehouse_id
), joined AS (
    SELECT
        dm.*, p.product_name, p.family, p.primary_supplier_id, ld.lead, ld.lead_sd,
        ld.lead / 30.4375::DOUBLE AS months, ld.lead_sd / 30.4375::DOUBLE AS months_sd,
        lt.reorder_point AS current_reorder_point
    FROM demand dm
    JOIN products p ON p.product_id = dm.product_id
    LEFT JOIN lead ld ON ld.supplier_id = p.primary_supplier_id
    JOIN latest lt ON lt.product_id = dm.product_id AND lt.warehouse_id = dm.warehouse_id AND lt.rn = 1
), safety AS (
    SELECT *, 1.6448536269514715::DOUBLE * sqrt(months * sd * sd + d * d * months_sd * months_sd) AS ss
    FROM joined
)
SELECT
    product_id,
    warehouse_id,
    product_name,
    family,
    primary_supplier_id AS supplier_id,
    demand_months,
    round_even(d, 2) AS mean_monthly_demand,
    round_even(sd, 2) AS demand_stddev,
    round_even(lead, 2) AS lead_days,
    round_even(lead_sd, 2) AS lead_days_stddev,
    CAST(ceil(ss) AS BIGINT) AS safety_stock,
    CAST(ceil(ss + d * months) AS BIGINT) AS suggested_reorder_point,
    current_reorder_point
FROM safety
