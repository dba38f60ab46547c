-- uses: patient_eligibility
WITH eligible AS (
    SELECT final_method, patient_id, opt_in = 'OPT-IN' AS opted_in,
        focus_status IN ('PREFERRED', 'COVERED') AS focus_open,
        rival_status IN ('PREFERRED', 'COVERED') AS rival_open
    FROM patient_eligibility
    WHERE patient_id IS NOT NULL AND final_eligible = 1
)
SELECT final_method, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (WHERE opted_in) AS opted_in_count,
    count(DISTINCT patient_id) FILTER (WHERE focus_open) AS covered_count,
    count(DISTINCT patient_id) FILTER (WHERE focus_open AND opted_in) AS access_count,
    count(DISTINCT patient_id) FILTER (WHERE rival_open AND opted_in) AS rival_access_count,
    access_count / patient_count AS access_share
FROM eligible
GROUP BY ROLLUP (final_method)
HAVING patient_count > 0
