-- uses: film_catalog_flat, film_catalog_nested, film_catalog_scraped
WITH pooled AS (
    SELECT 'flat' AS origin, movie_title, director_name, title_year FROM film_catalog_flat
    UNION ALL
    SELECT 'nested', movie_title, director_name, title_year FROM film_catalog_nested
    UNION ALL
    SELECT 'scraped', movie_title, director_name, title_year FROM film_catalog_scraped
)
SELECT movie_title, count(DISTINCT (director_name, title_year)) AS version_count,
    count(*) FILTER (WHERE origin = 'flat') AS flat_rows,
    count(*) FILTER (WHERE origin = 'nested') AS nested_rows,
    count(*) FILTER (WHERE origin = 'scraped') AS scraped_rows,
    min(title_year) AS first_year, max(title_year) AS last_year
FROM pooled
WHERE movie_title <> ''
GROUP BY movie_title
HAVING version_count > 1
