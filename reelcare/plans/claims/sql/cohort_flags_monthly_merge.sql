-- uses: cohort_code_sets
WITH known AS (
    SELECT 'new' AS state, * FROM claims
    UNION ALL
    SELECT 'old', * FROM claims
    WHERE loaded_at < (SELECT date_trunc('month', max(service_date)) FROM claims
        WHERE feed = 'pharmacy_a')
), in_window AS (
    FROM known
    QUALIFY max(service_date) FILTER (WHERE feed = 'pharmacy_a')
        OVER (PARTITION BY state) - service_date
        BETWEEN 0 AND 730
), patients AS (
    SELECT patient_id,
        list_sort(list(DISTINCT cohort) FILTER (WHERE state = 'old')) AS had,
        coalesce(list_sort(list(DISTINCT cohort) FILTER (WHERE state = 'new')), []) AS has
    FROM in_window JOIN cohort_code_sets USING (code)
    WHERE patient_id IS NOT NULL AND cohort IN (
        'rx_injectable', 'rx_any', 'rx_focus', 'dx_obesity', 'px_obesity', 'rx_glp1', 'dx_t2d')
    GROUP BY patient_id
)
SELECT patient_id,
    CASE
        WHEN had IS NULL THEN 'insert'
        WHEN len(has) = 0 THEN 'delete'
        ELSE 'update'
    END AS change_kind,
    ('rx_injectable' IN has)::INT AS rx_injectable,
    ('rx_any' IN has)::INT AS rx_any,
    ('rx_focus' IN has)::INT AS rx_focus,
    ('dx_obesity' IN has)::INT AS dx_obesity,
    ('px_obesity' IN has)::INT AS px_obesity,
    ('rx_glp1' IN has)::INT AS rx_glp1,
    ('dx_t2d' IN has)::INT AS dx_t2d
FROM patients
WHERE had IS DISTINCT FROM has
