-- uses: window_claims, cohort_code_sets
SELECT claim_id, line_no, feed, patient_id, person_id, service_date, code,
    ('rx_injectable' IN cohorts)::INT AS rx_injectable,
    ('rx_any' IN cohorts)::INT AS rx_any,
    ('rx_focus' IN cohorts)::INT AS rx_focus,
    ('dx_obesity' IN cohorts)::INT AS dx_obesity,
    ('px_obesity' IN cohorts)::INT AS px_obesity,
    ('rx_glp1' IN cohorts)::INT AS rx_glp1,
    ('dx_t2d' IN cohorts)::INT AS dx_t2d
FROM window_claims
JOIN (SELECT code, list(cohort) AS cohorts FROM cohort_code_sets GROUP BY code) USING (code)
WHERE rx_injectable + rx_any + rx_focus + dx_obesity + px_obesity + rx_glp1 + dx_t2d > 0
