WITH days AS (
    SELECT patient_id, service_date,
        service_date - lag(service_date) OVER (PARTITION BY patient_id ORDER BY service_date) AS gap
    FROM claims JOIN code_lists USING (code)
    WHERE list_name = 'drugs_a' AND patient_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY patient_id, service_date
), numbered AS (
    SELECT *, sum(if(gap > 60, 1, 0))
        OVER (PARTITION BY patient_id ORDER BY service_date) AS episode
    FROM days
)
SELECT patient_id, min(service_date) AS first_fill, max(service_date) AS last_fill,
    count(*)::INT AS fill_days
FROM numbered
GROUP BY patient_id, episode
