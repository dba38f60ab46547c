WITH listed AS (
    SELECT DISTINCT patient_id, claim_id, service_date, feed, list_name
    FROM claims JOIN code_lists USING (code)
)
SELECT patient_id, fill.claim_id, fill.service_date AS fill_date,
    max(diagnosis.service_date) AS diagnosis_date
FROM listed AS fill JOIN listed AS diagnosis USING (patient_id)
WHERE fill.feed IN ('pharmacy_a', 'pharmacy_b') AND fill.list_name = 'drugs_a'
    AND diagnosis.feed IN ('medical_a', 'medical_b') AND diagnosis.list_name = 'diagnosis_list'
    AND fill.service_date - diagnosis.service_date BETWEEN 0 AND 90
GROUP BY ALL
