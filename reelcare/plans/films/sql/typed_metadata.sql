-- The nested file with its id, year and rating, each null where it cannot be read.
SELECT *,
    if(regexp_full_match(film_id, '\d{1,18}'), try_cast(film_id AS BIGINT), NULL) AS film_key,
    if(regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001',
        year(try_cast(release_date AS DATE)), NULL)::INT AS release_year,
    if(vote_count > 0 AND NOT isnan(vote_average), vote_average, NULL) AS rating
FROM films_nested
