-- uses: cohort_code_sets
WITH runs AS (
    SELECT max(service_date) AS window_end, row_number() OVER (ORDER BY max(service_date)) AS run
    FROM claims
    WHERE feed = 'pharmacy_a' AND service_date IS NOT NULL
    GROUP BY date_trunc('month', service_date)
), members AS (
    SELECT DISTINCT run, cohort, patient_id
    FROM claims
    JOIN cohort_code_sets USING (code)
    JOIN runs ON service_date BETWEEN window_end - 730 AND window_end
    WHERE patient_id IS NOT NULL
), compared AS (
    FROM (SELECT *, true AS is_in FROM members)
    FULL JOIN (SELECT run + 1 AS run, cohort, patient_id, true AS was_in FROM members)
        USING (run, cohort, patient_id)
), grid AS (
    SELECT *, unnest([
        'rx_any', 'rx_injectable', 'rx_focus', 'rx_other_injectable', 'rx_oral_branded',
        'rx_generic', 'rx_glp1', 'rx_t2d', 'rx_brand_b1', 'rx_brand_b2',
        'dx_obesity', 'px_obesity', 'dx_t2d'
    ]) AS cohort
    FROM runs
)
SELECT window_end, cohort, count(is_in) AS patient_count,
    count(is_in) FILTER (WHERE was_in IS NULL) AS entered_count,
    count(was_in) FILTER (WHERE is_in IS NULL) AS exited_count
FROM grid LEFT JOIN compared USING (run, cohort)
GROUP BY ALL
