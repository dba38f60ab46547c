WITH matched AS (
    SELECT patient.patient_id, lpad(patient.patient_id, 15, '0') AS padded_id,
        count(*) FILTER (WHERE patient_ref.patient_id = patient.patient_id) AS exact_rows,
        count(patient_ref.patient_id) AS padded_rows
    FROM (SELECT DISTINCT patient_id FROM claims WHERE patient_id IS NOT NULL) AS patient
    LEFT JOIN patient_ref
        ON lpad(patient_ref.patient_id, 15, '0') = lpad(patient.patient_id, 15, '0')
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN padded_rows = 0 THEN 'missing'
        WHEN exact_rows = 0 THEN 'padded_only'
        ELSE 'several'
    END AS finding
FROM matched
WHERE exact_rows <> 1 OR padded_rows <> 1
