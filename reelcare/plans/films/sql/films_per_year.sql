-- uses: typed_metadata
WITH years AS (
    SELECT 'films_flat' AS source_table, try_cast(trunc(title_year) AS INT) AS release_year
    FROM films_flat
    UNION ALL
    SELECT 'films_nested', release_year FROM typed_metadata
)
SELECT source_table, release_year, count(*) AS film_count,
    row_number() OVER (PARTITION BY source_table ORDER BY release_year NULLS LAST)::INT AS place
FROM years
GROUP BY source_table, release_year
