-- uses: patient_eligibility
SELECT final_method, age_band, gender,
    count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (WHERE pre_final_eligible = 1) AS pre_final_count,
    count(DISTINCT patient_id) FILTER (WHERE working_eligible = 1) AS working_count,
    count(DISTINCT patient_id) FILTER (WHERE final_eligible = 1) AS final_count
FROM patient_eligibility
WHERE patient_id IS NOT NULL
GROUP BY CUBE (final_method, age_band, gender)
HAVING patient_count > 0
