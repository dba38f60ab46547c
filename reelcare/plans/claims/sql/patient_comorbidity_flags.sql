-- uses: window_claims, comorbidity_code_sets
SELECT patient_id,
    bool_or(cohort = 'pediatric')::INT AS pediatric,
    bool_or(cohort = 'morbid')::INT AS morbid,
    bool_or(cohort = 'overweight')::INT AS overweight,
    bool_or(cohort = 'induced')::INT AS induced,
    bool_or(cohort = 'comorbid')::INT AS comorbid,
    bool_or(cohort = 'preg_bariatric')::INT AS preg_bariatric
FROM window_claims JOIN comorbidity_code_sets USING (code)
GROUP BY patient_id
