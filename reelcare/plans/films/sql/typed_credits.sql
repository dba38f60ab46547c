-- The credits file with its id as a number, null where it cannot be read.
SELECT *, if(regexp_full_match(film_id, '\d{1,18}'), try_cast(film_id AS BIGINT), NULL) AS film_key
FROM film_credits
