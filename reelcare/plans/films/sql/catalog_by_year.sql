-- uses: film_catalog_final
SELECT row_number() OVER (ORDER BY title_year DESC, row_pos) - 1 AS sorted_pos, * EXCLUDE (row_pos)
FROM film_catalog_final
