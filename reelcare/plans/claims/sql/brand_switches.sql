WITH fills AS (
    SELECT DISTINCT patient_id, service_date, brand
    FROM claims JOIN code_lists USING (code)
    WHERE list_name = 'drugs_a'
        AND patient_id IS NOT NULL AND service_date IS NOT NULL AND brand IS NOT NULL
), followed AS (
    SELECT *, lag(brand) OVER (PARTITION BY patient_id ORDER BY service_date, brand) AS from_brand
    FROM fills
)
SELECT date_trunc('month', service_date)::DATE AS service_month, from_brand, brand AS to_brand,
    count(*) AS fill_count, count(DISTINCT patient_id) AS patient_count
FROM followed
GROUP BY ALL
