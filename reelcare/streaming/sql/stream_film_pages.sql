-- uses: film_catalog_scraped
SELECT * EXCLUDE (page_id, table_idx, row_idx), page_id
FROM film_catalog_scraped
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY movie_title
    ORDER BY title_year DESC, page_id DESC, table_idx DESC, row_idx DESC) = 1
