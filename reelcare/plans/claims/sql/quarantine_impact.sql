-- uses: patient_eligibility, validated_eligibility, judged_claims
-- uses: cohort_code_sets, comorbidity_code_sets
WITH raw AS (
    SELECT patient_id, if(max(final_eligible) = 1, 'eligible', 'in_study') AS standing
    FROM patient_eligibility GROUP BY patient_id
), validated AS (
    SELECT patient_id, if(max(final_eligible) = 1, 'eligible', 'in_study') AS standing
    FROM validated_eligibility GROUP BY patient_id
), counted_codes AS (
    SELECT code FROM comorbidity_code_sets
    UNION
    SELECT code FROM cohort_code_sets WHERE cohort IN
        ('rx_injectable', 'rx_any', 'rx_focus', 'dx_obesity', 'px_obesity', 'rx_glp1', 'dx_t2d')
), lost AS (
    SELECT patient_id, string_agg(DISTINCT verdict, ',' ORDER BY verdict) AS reasons
    FROM judged_claims SEMI JOIN counted_codes USING (code)
    WHERE verdict <> 'accepted'
        AND (SELECT max(service_date) FROM claims WHERE feed = 'pharmacy_a') - service_date
            BETWEEN 0 AND 730
    GROUP BY patient_id
)
SELECT patient_id, coalesce(raw.standing, 'absent') AS raw_standing,
    coalesce(validated.standing, 'absent') AS validated_standing, coalesce(reasons, '') AS reasons
FROM raw FULL JOIN validated USING (patient_id) LEFT JOIN lost USING (patient_id)
WHERE patient_id IS NOT NULL AND raw.standing IS DISTINCT FROM validated.standing
