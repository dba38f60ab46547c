-- uses: typed_metadata, typed_credits, literal_lists, literal_names
WITH admitted AS (
    SELECT film.*
    FROM typed_metadata AS film
    LEFT JOIN literal_names AS country ON country.text = film.production_countries
    WHERE original_language = 'en' AND release_year > 1970 AND title <> ''
        AND runtime >= 84 AND NOT isnan(runtime)
        AND coalesce(len(list_filter(names, lambda name: name = 'United States of America')), 1) = 1
), cells AS (
    SELECT 'films_nested' AS source_table, row_no, film_key,
        unnest(['film_id', 'genres', 'production_countries']) AS column_name,
        unnest([film_id, genres, production_countries]) AS text
    FROM admitted
    UNION ALL
    SELECT 'film_credits', row_no, film_key,
        unnest(['cast_list', 'crew_list']), unnest([cast_list, crew_list])
    FROM typed_credits SEMI JOIN admitted USING (film_key)
    UNION ALL
    SELECT 'film_credits', row_no, film_key, 'film_id', film_id FROM typed_credits
)
SELECT source_table, row_no, column_name
FROM cells LEFT JOIN literal_lists USING (text)
WHERE if(column_name = 'film_id', film_key IS NULL, tokens IS NULL)
