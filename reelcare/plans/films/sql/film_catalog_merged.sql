-- uses: film_catalog_flat, film_catalog_nested
WITH stacked AS (
    SELECT [0, row_pos] AS place,
        nullif(movie_title, '') AS movie_title, director_name,
        actor_1_name, actor_2_name, actor_3_name, genres, title_year
    FROM film_catalog_flat
    UNION ALL
    SELECT [1, film_row, credit_row], * EXCLUDE (film_row, credit_row) FROM film_catalog_nested
), kept AS (
    FROM stacked QUALIFY row_number() OVER (PARTITION BY movie_title ORDER BY place DESC) = 1
)
SELECT row_number() OVER (ORDER BY place) - 1 AS row_pos, * EXCLUDE (place) FROM kept
