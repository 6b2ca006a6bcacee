-- Supplier risk: late share, mean lateness, reject share and lead-time spread
-- from current orders (the master record stands in for suppliers without
-- orders), each min-max scaled over all suppliers, combined as a weighted
-- mean with weights 0.4, 0.2, 0.2, 0.2 and scaled to 0-100.
WITH cur AS (
    SELECT DISTINCT p.*
    FROM purchase_orders p
    JOIN (SELECT po_id, max(loaded_at) AS latest FROM purchase_orders GROUP BY po_id) l
      ON p.po_id = l.po_id AND p.loaded_at = l.latest
), per_supplier AS (
    SELECT
        supplier_id,
        count(*) AS pos,
        avg(CAST(on_time_flag AS DOUBLE)) AS on_time,
        avg(CAST(CASE WHEN days_late > 0 THEN days_late WHEN days_late IS NOT NULL THEN 0 END AS DOUBLE))
            AS mean_days_late,
        sum(qty_rejected) AS rejected,
        sum(qty_received) AS received,
        avg(date_diff('day', order_date, actual_receipt_date)) AS lead_days_mean,
        stddev_samp(date_diff('day', order_date, actual_receipt_date)) AS lead_days_stddev
    FROM cur
    GROUP BY supplier_id
), factors AS (
    SELECT
        s.supplier_id, s.supplier_name, s.country,
        CAST(coalesce(a.pos, 0) AS BIGINT) AS pos,
        s.reliability_score, s.defect_rate,
        coalesce(1.0::DOUBLE - a.on_time, 1.0::DOUBLE - s.reliability_score) AS late_share,
        a.mean_days_late,
        coalesce(CAST(a.rejected AS DOUBLE) / NULLIF(CAST(a.received AS DOUBLE), 0), s.defect_rate)
            AS reject_share,
        a.lead_days_mean,
        a.lead_days_stddev
    FROM suppliers s
    LEFT JOIN per_supplier a ON a.supplier_id = s.supplier_id
), bounds AS (
    SELECT
        min(late_share) AS lo1, max(late_share) AS hi1,
        min(mean_days_late) AS lo2, max(mean_days_late) AS hi2,
        min(reject_share) AS lo3, max(reject_share) AS hi3,
        min(lead_days_stddev) AS lo4, max(lead_days_stddev) AS hi4
    FROM factors
), scaled AS (
    SELECT
        f.*,
        CASE WHEN late_share IS NULL THEN NULL WHEN hi1 = lo1 THEN 0.0::DOUBLE
             ELSE (late_share - lo1) / (hi1 - lo1) END AS s1,
        CASE WHEN mean_days_late IS NULL THEN NULL WHEN hi2 = lo2 THEN 0.0::DOUBLE
             ELSE (mean_days_late - lo2) / (hi2 - lo2) END AS s2,
        CASE WHEN reject_share IS NULL THEN NULL WHEN hi3 = lo3 THEN 0.0::DOUBLE
             ELSE (reject_share - lo3) / (hi3 - lo3) END AS s3,
        CASE WHEN lead_days_stddev IS NULL THEN NULL WHEN hi4 = lo4 THEN 0.0::DOUBLE
             ELSE (lead_days_stddev - lo4) / (hi4 - lo4) END AS s4
    FROM factors f, bounds
), scored AS (
    SELECT
        *,
        (coalesce(s1 * 0.4::DOUBLE, 0.0::DOUBLE) + coalesce(s2 * 0.2::DOUBLE, 0.0::DOUBLE)
         + coalesce(s3 * 0.2::DOUBLE, 0.0::DOUBLE) + coalesce(s4 * 0.2::DOUBLE, 0.0::DOUBLE))
        * 100.0::DOUBLE
        / NULLIF(
            (CASE WHEN s1 IS NOT NULL THEN 0.4::DOUBLE ELSE 0.0::DOUBLE END)
            + (CASE WHEN s2 IS NOT NULL THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
            + (CASE WHEN s3 IS NOT NULL THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
            + (CASE WHEN s4 IS NOT NULL THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END), 0) AS score
    FROM scaled
)
SELECT
    supplier_id,
    supplier_name,
    country,
    pos,
    reliability_score,
    defect_rate,
    round_even(late_share, 4) AS late_share,
    round_even(mean_days_late, 2) AS mean_days_late,
    round_even(reject_share, 4) AS reject_share,
    round_even(lead_days_mean, 2) AS lead_days_mean,
    round_even(lead_days_stddev, 2) AS lead_days_stddev,
    round_even(score, 1) AS risk_score,
    CASE WHEN score >= 60 THEN 'high' WHEN score >= 30 THEN 'medium' WHEN score IS NOT NULL THEN 'low' END
        AS risk_tier
FROM scored
ORDER BY risk_score DESC NULLS LAST, supplier_id
