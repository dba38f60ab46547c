-- uses: injectable_fills
SELECT claim_id, fill.plan_id, service_date, fill.brand, snapshot_month, coverage_status
FROM injectable_fills AS fill
LEFT JOIN formulary ON formulary.plan_id = fill.plan_id AND formulary.brand = fill.brand
    AND snapshot_month <= service_date
QUALIFY row_number() OVER (
    PARTITION BY claim_id, fill.plan_id, service_date, fill.brand
    ORDER BY snapshot_month DESC, lives DESC NULLS LAST, coverage_status NULLS LAST) = 1
