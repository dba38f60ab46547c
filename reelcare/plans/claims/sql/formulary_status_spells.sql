WITH dominant AS (
    SELECT plan_id, brand, date_trunc('month', snapshot_month)::DATE AS first_day,
        first(coverage_status ORDER BY lives DESC NULLS LAST, coverage_status) AS coverage_status
    FROM formulary
    WHERE COLUMNS(* EXCLUDE (lives)) IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, lag(coverage_status) OVER history = coverage_status
        AND date_diff('month', lag(first_day) OVER history, first_day) = 1 AS continues
    FROM dominant
    WINDOW history AS (PARTITION BY plan_id, brand ORDER BY first_day)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1))
        OVER (PARTITION BY plan_id, brand ORDER BY first_day) AS spell
    FROM marked
)
SELECT plan_id, brand, min(first_day) AS first_month, max(first_day) AS last_month, coverage_status,
    count(*)::INT AS month_count,
        max(first_day) = (SELECT max(first_day) FROM dominant) AS is_current
FROM numbered
GROUP BY plan_id, brand, coverage_status, spell
