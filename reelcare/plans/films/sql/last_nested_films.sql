-- uses: film_catalog_nested
SELECT * EXCLUDE (film_row, credit_row)
FROM film_catalog_nested
QUALIFY row_number() OVER (PARTITION BY movie_title ORDER BY film_row DESC, credit_row DESC) = 1
