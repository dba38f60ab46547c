-- uses: patient_eligibility
WITH flags AS (
    SELECT patient_id, 1 AS population, COLUMNS(lambda name: NOT regexp_matches(
        name, '_id$|_plan$|_method$|_status$|_band$|^gender$|^opt_in$'))
    FROM (SELECT 1 AS any_id) LEFT JOIN patient_eligibility ON true
), counted AS (
    SELECT measure_name,
        count(DISTINCT patient_id) FILTER (WHERE flag = 1) AS patient_count,
        count(patient_id) FILTER (WHERE flag = 1) AS row_count
    FROM flags UNPIVOT INCLUDE NULLS (flag FOR measure_name IN (COLUMNS(* EXCLUDE (patient_id))))
    GROUP BY measure_name
)
SELECT *, patient_count / nullif(max(patient_count) OVER (), 0) AS population_share FROM counted
