-- uses: film_page_tables, wanted_page_tables, title_genre_lookup
WITH listed AS (
    SELECT page_id, table_idx, row_idx, list_year,
        first(cell_text ORDER BY col_idx) FILTER (WHERE header = 'Title') AS title,
        first(cell_text ORDER BY col_idx) FILTER (WHERE header = 'Cast and crew') AS credit
    FROM film_page_tables JOIN wanted_page_tables USING (page_id, table_idx)
    GROUP BY ALL
), split AS (
    SELECT *, string_split(string_split(credit, 'screenplay); ')[-1], ', ') AS actors FROM listed
)
SELECT page_id, table_idx, row_idx,
    lower(title) AS movie_title,
    lower(string_split(credit, ' (director')[1]) AS director_name,
    lower(actors[1]) AS actor_1_name,
    lower(if(len(actors) < 2, ' ', actors[2])) AS actor_2_name,
    lower(if(len(actors) < 3, ' ', actors[3])) AS actor_3_name,
    lower(genres) AS genres,
    list_year AS title_year
FROM split LEFT JOIN title_genre_lookup ON search_title = title
