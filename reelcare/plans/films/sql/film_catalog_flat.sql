-- uses: year_limit
SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_pos,
    left(lower(coalesce(nullif(movie_title, ''), 'unknown')), -1) AS movie_title,
    lower(coalesce(nullif(director_name, ''), 'unknown')) AS director_name,
    lower(coalesce(nullif(actor_1_name, ''), 'unknown')) AS actor_1_name,
    lower(coalesce(nullif(actor_2_name, ''), 'unknown')) AS actor_2_name,
    lower(coalesce(nullif(actor_3_name, ''), 'unknown')) AS actor_3_name,
    replace(lower(coalesce(nullif(genres, ''), 'unknown')), '|', ' ') AS genres,
    try_cast(trunc(title_year) AS INT) AS title_year
FROM films_flat
WHERE country IN ('USA', 'UK')
    AND title_year > (FROM year_limit) AND NOT isnan(title_year)
    AND duration >= 74 AND NOT isnan(duration)
