-- uses: window_claims, cohort_code_sets, comorbidity_code_sets
WITH codes AS (
    FROM cohort_code_sets UNION ALL FROM comorbidity_code_sets
), hits AS (
    SELECT cohort, code, patient_id,
        count(DISTINCT code) OVER (PARTITION BY patient_id, cohort) = 1 AS is_sole
    FROM window_claims JOIN codes USING (code)
)
SELECT cohort, code, count(patient_id) AS row_count, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (WHERE is_sole) AS sole_patients
FROM codes LEFT JOIN hits USING (cohort, code)
WHERE code IS NOT NULL
GROUP BY cohort, code
