-- uses: patient_eligibility, window_claims
-- The final rule is applied anew for every day by which the window can move on.
WITH eligible AS (
    SELECT patient_id, string_agg(DISTINCT rule, ',' ORDER BY rule) AS rule_names
    FROM (FROM patient_eligibility WHERE final_eligible = 1 AND patient_id IS NOT NULL)
    UNPIVOT (holds FOR rule IN (
        bmi_30_plus, bmi_27_comorbid, unspecified_comorbid, pregnancy_comorbid, unspecified_morbid
    ))
    WHERE holds = 1
    GROUP BY patient_id
), hits AS (
    SELECT patient_id, person_id, cohort, service_date, claim_id
    FROM window_claims
    JOIN (FROM cohort_code_sets UNION ALL FROM comorbidity_code_sets) USING (code)
    SEMI JOIN eligible USING (patient_id)
), ends AS (
    SELECT max(service_date) + unnest(range(1, 732))::INT AS window_end
    FROM claims
    WHERE feed = 'pharmacy_a'
), own AS (
    SELECT patient_id, people.person_id, cohort, max(service_date) AS latest
    FROM (SELECT DISTINCT patient_id, person_id FROM hits) AS people JOIN hits USING (patient_id)
    WHERE people.person_id IS NOT DISTINCT FROM hits.person_id
        OR cohort IN (SELECT cohort FROM comorbidity_code_sets)
    GROUP BY ALL
), held AS (
    SELECT patient_id, person_id, window_end,
        coalesce(list(cohort) FILTER (WHERE latest >= window_end - 730), []) AS cohorts
    FROM own, ends
    GROUP BY ALL
), judged AS (
    SELECT patient_id, window_end,
        'dx_obesity' IN cohorts AS obese, 'comorbid' IN cohorts AS comorbid,
        obese AND bmi_band IN ('-', 'Other or unspecified obesity') AS unspecified,
        cohorts && [
            'rx_injectable', 'rx_any', 'rx_focus', 'dx_obesity', 'px_obesity', 'rx_glp1', 'dx_t2d'
        ] AND NOT (unspecified AND 'pediatric' IN cohorts) AND (
            obese AND bmi_band IN ('BMI 30-34.9', 'BMI 35-39.9', 'BMI 40+')
            OR comorbid AND (obese AND bmi_band = 'BMI 27-29.9' OR 'preg_bariatric' IN cohorts)
            OR unspecified AND 'morbid' IN cohorts
            OR unspecified AND comorbid AND cohorts && ['overweight', 'induced']
        ) AS is_eligible
    FROM held
    JOIN (SELECT DISTINCT patient_id, bmi_band FROM patient_eligibility) USING (patient_id)
), lapses AS (
    SELECT patient_id, min(window_end) AS lapse_date
    FROM (SELECT patient_id, window_end FROM judged GROUP BY ALL HAVING NOT bool_or(is_eligible))
    GROUP BY patient_id
), newest AS (
    SELECT patient_id,
        max({'day': service_date, 'id': claim_id}) FILTER (WHERE cohort = 'dx_obesity') AS obesity,
        max({'day': service_date, 'id': claim_id}) FILTER (WHERE cohort = 'comorbid') AS other
    FROM hits
    GROUP BY patient_id
)
SELECT patient_id, rule_names, obesity.day AS obesity_date, obesity.id AS obesity_claim_id,
    other.day AS comorbid_date, other.id AS comorbid_claim_id, lapse_date
FROM eligible JOIN newest USING (patient_id) JOIN lapses USING (patient_id)
