WITH windowed AS (
    SELECT *, date_trunc('week', service_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM claims
    WHERE service_date IS NOT NULL
)
SELECT plan_id, window_start, count(*) AS line_count,
    count(*) FILTER (WHERE loaded_at::DATE - service_date > 30) AS late_count
FROM windowed
GROUP BY ALL
