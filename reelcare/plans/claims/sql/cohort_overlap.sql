-- uses: window_claims, cohort_code_sets
WITH members AS (
    SELECT cohort,
        coalesce(list(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL), []) AS ids
    FROM unnest([
        'rx_injectable', 'rx_any', 'rx_focus', 'dx_obesity', 'px_obesity', 'rx_glp1', 'dx_t2d'
    ]) AS cohorts(cohort)
    LEFT JOIN (FROM window_claims JOIN cohort_code_sets USING (code)) USING (cohort)
    GROUP BY cohort
)
SELECT a.cohort AS cohort_a, b.cohort AS cohort_b,
    len(a.ids) AS patients_a, len(b.ids) AS patients_b,
    len(a.ids) + len(b.ids) - len(list_distinct(a.ids || b.ids)) AS patients_both,
    patients_both / nullif(len(list_distinct(a.ids || b.ids)), 0) AS jaccard
FROM members AS a JOIN members AS b ON a.cohort < b.cohort
