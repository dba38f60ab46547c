-- uses: patient_profile
SELECT patient_id, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
    count(DISTINCT [person_id]) AS person_ids,
    count(DISTINCT (final_plan, final_method)) AS plans,
    count(DISTINCT (focus_status, rival_status)) AS statuses,
    count(DISTINCT (age_band, gender)) AS demographics,
    count(DISTINCT opt_in) AS opt_ins,
    count(DISTINCT bmi_band) AS bmi_bands
FROM patient_profile AS whole_row
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING row_count > 1
