WITH cells AS (
    SELECT unnest(['original_language', 'production_countries']) AS column_name,
        unnest([original_language, production_countries]) AS cell_value
    FROM films_nested
)
SELECT column_name, cell_value, count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell_value) AS place
FROM cells
WHERE cell_value IS NOT NULL
GROUP BY column_name, cell_value
