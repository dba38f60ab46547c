-- uses: typed_metadata, typed_credits, literal_names, year_limit
WITH pairs AS (
    SELECT film.row_no AS film_row, credit.row_no AS credit_row, title, release_year,
        crew.directors,
        actors.names[1:3] AS leads,
        list_filter(genre.names, lambda name: name IS DISTINCT FROM 'TV Movie') AS kinds
    FROM typed_metadata AS film
    JOIN typed_credits AS credit USING (film_key)
    JOIN literal_names AS genre ON genre.text = film.genres
    JOIN literal_names AS country ON country.text = film.production_countries
    JOIN literal_names AS actors ON actors.text = credit.cast_list
    JOIN literal_names AS crew ON crew.text = credit.crew_list
    WHERE original_language = 'en' AND release_year > (FROM year_limit) AND title <> ''
        AND runtime >= 84 AND NOT isnan(runtime)
        AND len(list_filter(country.names, lambda name: name = 'United States of America')) = 1
)
SELECT film_row, credit_row,
    lower(title) AS movie_title,
    lower(if(len(directors) = 0, ' ', array_to_string(directors, ' '))) AS director_name,
    lower(coalesce(leads[1], ' ')) AS actor_1_name,
    lower(coalesce(leads[2], ' ')) AS actor_2_name,
    lower(coalesce(leads[3], ' ')) AS actor_3_name,
    lower(if(len(kinds) = 0, ' ', array_to_string(
        list_transform(kinds, lambda kind: if(kind = 'Science Fiction', 'Sci-Fi', kind)), ' '
    ))) AS genres,
    release_year AS title_year
FROM pairs
WHERE list_count(directors || leads || kinds) = len(directors || leads || kinds)
