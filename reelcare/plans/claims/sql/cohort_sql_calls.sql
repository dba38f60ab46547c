-- uses: window_claims, cohort_code_sets, comorbidity_code_sets
WITH asked AS (
    SELECT 1 AS call_no, *, list_position(
        ['rx_injectable', 'rx_any', 'rx_focus', 'dx_obesity', 'rx_glp1', 'px_obesity', 'dx_t2d'],
        cohort
    ) AS place
    FROM cohort_code_sets
    UNION ALL
    SELECT 2, *, list_position(
        ['pediatric', 'morbid', 'overweight', 'induced', 'comorbid', 'preg_bariatric'], cohort
    )
    FROM comorbidity_code_sets
), named AS (
    SELECT call_no, code, string_agg(cohort, ',' ORDER BY place) AS cohorts
    FROM asked
    WHERE place IS NOT NULL
    GROUP BY ALL
)
SELECT call_no, claim_id, line_no, feed, patient_id, person_id, service_date, code, cohorts
FROM window_claims JOIN named USING (code)
