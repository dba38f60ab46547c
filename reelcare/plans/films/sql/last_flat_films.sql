-- uses: film_catalog_flat
SELECT * EXCLUDE (row_pos)
FROM film_catalog_flat
QUALIFY row_number() OVER (PARTITION BY movie_title ORDER BY row_pos DESC) = 1
