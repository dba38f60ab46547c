-- uses: film_catalog_final, film_catalog_merged, film_catalog_nested
WITH from_files AS (
    SELECT movie_title
    FROM film_catalog_merged
    WHERE '' NOT IN (movie_title, director_name, actor_1_name, actor_2_name, actor_3_name, genres)
)
SELECT title_year,
    CASE
        WHEN movie_title NOT IN (FROM from_files) THEN 'scraped'
        WHEN movie_title IN (SELECT movie_title FROM film_catalog_nested) THEN 'nested'
        ELSE 'flat'
    END AS origin,
    count(*) AS title_count,
    count(*) FILTER (WHERE director_name IN ('', ' ', 'unknown')) AS no_director,
    count(*) FILTER (WHERE actor_1_name IN ('', ' ', 'unknown')) AS no_actor,
    count(*) FILTER (WHERE genres IN ('', ' ', 'unknown')) AS no_genre
FROM film_catalog_final
GROUP BY ALL
