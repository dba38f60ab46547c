-- uses: window_claims, cohort_code_sets
SELECT patient_id, cohort, max(service_date) AS last_hit_date
FROM window_claims JOIN cohort_code_sets USING (code)
WHERE patient_id IS NOT NULL
GROUP BY ALL
