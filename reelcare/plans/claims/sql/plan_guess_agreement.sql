-- uses: best_guess_plan
WITH register AS (
    SELECT lpad(patient_id, 15, '0') AS padded_id,
        coalesce(frequent_plan_y0, frequent_plan_y1, frequent_plan_y2) AS frequent,
        coalesce(recent_plan_y0, recent_plan_y1, recent_plan_y2) AS recent
    FROM patient_ref
)
SELECT payment_method, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (WHERE frequent IS NOT NULL) AS frequent_known,
    count(DISTINCT patient_id) FILTER (WHERE frequent = plan_id) AS frequent_agrees,
    count(DISTINCT patient_id) FILTER (WHERE recent IS NOT NULL) AS recent_known,
    count(DISTINCT patient_id) FILTER (WHERE recent = plan_id) AS recent_agrees
FROM best_guess_plan LEFT JOIN register ON padded_id = lpad(patient_id, 15, '0')
GROUP BY payment_method
