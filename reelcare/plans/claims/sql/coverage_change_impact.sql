-- uses: formulary_status_spells
WITH changes AS (
    SELECT new.plan_id, new.brand, new.first_month AS change_month,
        old.coverage_status AS old_status, new.coverage_status AS new_status
    FROM formulary_status_spells AS old
    JOIN formulary_status_spells AS new USING (plan_id, brand)
    WHERE new.first_month = old.last_month + INTERVAL 1 MONTH
), fills AS (
    SELECT DISTINCT patient_id, plan_id, service_date, brand AS filled,
        service_date = min(service_date) OVER (PARTITION BY patient_id, brand) AS is_start
    FROM claims JOIN code_lists USING (code)
    WHERE list_name = 'drugs_a' AND service_date <> DATE '1900-01-01'
        AND patient_id IS NOT NULL AND plan_id IS NOT NULL AND brand IS NOT NULL
), timed AS (
    SELECT *, filled = brand AS is_own,
        date_diff('month', change_month, service_date) BETWEEN -3 AND -1 AS is_before,
        date_diff('month', change_month, service_date) BETWEEN 0 AND 2 AS is_after
    FROM changes LEFT JOIN fills USING (plan_id)
)
SELECT plan_id, brand, change_month, old_status, new_status,
    count(*) FILTER (WHERE is_own AND is_before) AS fills_before,
    count(*) FILTER (WHERE is_own AND is_after) AS fills_after,
    count(*) FILTER (WHERE is_own AND is_before AND is_start) AS starts_before,
    count(*) FILTER (WHERE is_own AND is_after AND is_start) AS starts_after,
    fills_before / nullif(count(*) FILTER (WHERE is_before), 0) AS share_before,
    fills_after / nullif(count(*) FILTER (WHERE is_after), 0) AS share_after
FROM timed
GROUP BY plan_id, brand, change_month, old_status, new_status
