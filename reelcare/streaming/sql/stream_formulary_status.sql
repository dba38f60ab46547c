SELECT DISTINCT plan_id, brand, coverage_status, snapshot_month, lives
FROM formulary
WHERE plan_id IS NOT NULL AND brand IS NOT NULL
QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY plan_id, brand)
    AND lives IS NOT DISTINCT FROM max(lives) OVER (PARTITION BY plan_id, brand, snapshot_month)
