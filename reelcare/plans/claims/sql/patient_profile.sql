-- uses: resolved_plan, patient_cohort_flags, patient_comorbidity_flags
-- uses: formulary_status, plan_opt_in
WITH bands(lowest, band) AS (
    VALUES (0, '0-12'), (13, '13-17'), (18, '18-25'), (26, '26-35'),
        (36, '36-45'), (46, '46-55'), (56, '56-65'), (66, '65+')
), demographics AS (
    SELECT DISTINCT patient_id,
        if(age IS NULL, '-',
            (SELECT arg_max(band, lowest) FROM bands WHERE lowest <= age)) AS age_band,
        coalesce(gender, '-') AS gender
    FROM patient_ref
), planned AS (
    SELECT flags.*, plan.* EXCLUDE (patient_id, person_id)
    FROM resolved_plan AS plan
    JOIN patient_cohort_flags AS flags ON flags.patient_id IS NOT DISTINCT FROM plan.patient_id
        AND flags.person_id IS NOT DISTINCT FROM plan.person_id
), joined AS (
    SELECT planned.*, focus.coverage_status AS focus_status, rival.coverage_status AS rival_status,
        age_band, gender, opt_in, bmi_band, others.* EXCLUDE (patient_id)
    FROM planned
    LEFT JOIN demographics USING (patient_id)
    LEFT JOIN (SELECT DISTINCT * FROM patient_bmi) USING (patient_id)
    LEFT JOIN patient_comorbidity_flags AS others USING (patient_id)
    LEFT JOIN formulary_status AS focus ON focus.plan_id = final_plan AND focus.brand = 'QUORVA'
    LEFT JOIN formulary_status AS rival ON rival.plan_id = final_plan AND rival.brand = 'WEMBRAL'
    LEFT JOIN plan_opt_in ON plan_opt_in.plan_id = final_plan
)
SELECT patient_id, person_id, COLUMNS('^[rdp]x_'),
    coalesce(COLUMNS('_plan$|_method$|_status$|_band$|^gender$|^opt_in$'), '-'),
    coalesce(COLUMNS('^(pediatric|morbid|overweight|induced|comorbid|preg_bariatric)$'), 0)
FROM joined
