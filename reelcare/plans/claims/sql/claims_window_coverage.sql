WITH dated AS (
    SELECT *, max(service_date) FILTER (WHERE feed = 'pharmacy_a') OVER () AS window_end FROM claims
)
SELECT feed, window_end - 730 AS window_start, window_end,
    max(service_date) AS latest_service_date, max(loaded_at) AS latest_loaded_at,
    count(*) FILTER (WHERE window_end - service_date > 730) AS rows_before,
    count(*) FILTER (WHERE window_end - service_date BETWEEN 0 AND 730) AS rows_inside,
    count(*) FILTER (WHERE service_date > window_end) AS rows_after,
    count(*) - count(service_date) AS rows_undated
FROM dated
GROUP BY feed, window_end
