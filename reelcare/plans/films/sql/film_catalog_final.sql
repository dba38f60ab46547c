-- uses: film_catalog_scraped, film_catalog_merged
WITH stacked AS (
    SELECT [0, title_year, page_id, table_idx, row_idx] AS place,
        * EXCLUDE (page_id, table_idx, row_idx)
    FROM film_catalog_scraped
    UNION ALL
    SELECT [1, row_pos], * EXCLUDE (row_pos)
    FROM film_catalog_merged
    WHERE '' NOT IN (movie_title, director_name, actor_1_name, actor_2_name, actor_3_name, genres)
), kept AS (
    FROM stacked
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_title ORDER BY place DESC) = 1
)
SELECT row_number() OVER (ORDER BY place) - 1 AS row_pos, * EXCLUDE (place) FROM kept
