-- uses: film_catalog_final
-- Each catalog film's distinct features, with how many it has.
WITH listed AS (
    SELECT movie_title, title_year, 'genre' AS kind, unnest(string_split(genres, ' ')) AS feature
    FROM film_catalog_final
    UNION
    SELECT movie_title, title_year, 'actor', unnest([actor_1_name, actor_2_name, actor_3_name])
    FROM film_catalog_final
    UNION
    SELECT movie_title, title_year, 'director', director_name FROM film_catalog_final
)
SELECT *, count(*) OVER (PARTITION BY movie_title) AS features
FROM listed
WHERE feature NOT IN ('', ' ', 'unknown')
