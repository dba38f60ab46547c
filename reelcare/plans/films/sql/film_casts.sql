-- uses: literal_records
-- The distinct names in the casts of all credits rows of each film id.
SELECT DISTINCT film_id, name
FROM film_credits JOIN literal_records ON text = cast_list
WHERE film_id IS NOT NULL AND name IS NOT NULL
