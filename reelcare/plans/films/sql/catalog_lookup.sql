-- uses: film_catalog_flat
WITH shown AS (SELECT row_pos, movie_title, genres, title_year FROM film_catalog_flat)
SELECT 'position' AS request, * FROM shown WHERE row_pos = 2
UNION ALL
SELECT 'title', * FROM shown WHERE movie_title = 'untitled'
UNION ALL
SELECT 'genre', * FROM shown WHERE contains(' ' || genres || ' ', ' musical ')
