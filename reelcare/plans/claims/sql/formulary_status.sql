SELECT DISTINCT plan_id, brand, coverage_status, lives
FROM formulary
WHERE snapshot_month = (SELECT max(snapshot_month) FROM formulary)
    AND plan_id IS NOT NULL AND brand IN ('QUORVA', 'WEMBRAL')
QUALIFY lives IS NOT DISTINCT FROM max(lives) OVER (PARTITION BY plan_id, brand)
