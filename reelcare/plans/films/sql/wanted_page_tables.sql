-- The positions of each page's quarterly tables.
SELECT page_id, list_year, unnest(if(list_year = 2018, [2, 3, 4, 5], [3, 4, 5, 6])) AS table_idx
FROM film_pages
WHERE list_year IN (2018, 2019, 2020)
