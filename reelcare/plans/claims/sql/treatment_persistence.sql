-- uses: injectable_fills
WITH window_end AS (
    SELECT max(service_date) FROM claims WHERE feed = 'pharmacy_a'
), gaps AS (
    SELECT patient_id, brand, service_date,
        lead(service_date) OVER (PARTITION BY patient_id, brand ORDER BY service_date)
            - service_date AS gap
    FROM injectable_fills
    WHERE patient_id IS NOT NULL AND service_date <= (FROM window_end)
        AND service_date <> DATE '1900-01-01'
), courses AS (
    SELECT brand, min(service_date) FILTER (WHERE gap IS NULL OR gap > 60) AS last_fill,
        ((last_fill - min(service_date)) // 30)::INT AS last_period,
        (FROM window_end) - last_fill > 60 AS has_stopped
    FROM gaps
    GROUP BY patient_id, brand
), periods AS (
    SELECT brand, period::INT AS period,
        count(*) FILTER (WHERE period = last_period AND has_stopped) AS stopped,
        count(*) FILTER (WHERE period = last_period AND NOT has_stopped) AS censored,
        count(*) AS at_risk
    FROM (SELECT *, unnest(range(last_period + 1)) AS period FROM courses)
    GROUP BY brand, period
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY brand ORDER BY period) AS persistence
FROM periods
