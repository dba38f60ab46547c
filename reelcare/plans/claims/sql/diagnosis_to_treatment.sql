-- uses: injectable_fills
WITH diagnosed AS (
    SELECT patient_id, min(service_date) AS diagnosis_date
    FROM claims JOIN code_lists USING (code)
    WHERE list_name = 'diagnosis_list' AND patient_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY patient_id
)
SELECT patient_id, diagnosis_date,
    min(service_date) FILTER (WHERE service_date >= diagnosis_date) AS fill_date,
    first(brand ORDER BY service_date, brand)
        FILTER (WHERE service_date >= diagnosis_date) AS brand,
    (fill_date - diagnosis_date)::INT AS days_to_fill,
    coalesce(min(service_date) < diagnosis_date, false) AS treated_before
FROM diagnosed LEFT JOIN injectable_fills USING (patient_id)
GROUP BY patient_id, diagnosis_date
