-- uses: typed_metadata, typed_credits, literal_lists
WITH checked AS (
    SELECT 'films_nested' AS source_table, row_no, film_key, [genres, production_countries] AS lists
    FROM typed_metadata
    UNION ALL
    SELECT 'film_credits', row_no, film_key, [cast_list, crew_list] FROM typed_credits
)
SELECT source_table, row_no, 'bad_id' AS fault FROM checked WHERE film_key IS NULL
UNION
SELECT source_table, row_no, 'repeated_id' FROM checked WHERE film_key IS NOT NULL
QUALIFY row_no > min(row_no) OVER (PARTITION BY source_table, film_key)
UNION
SELECT source_table, row_no, 'unmatched_id' FROM checked WHERE film_key IS NOT NULL
QUALIFY count(DISTINCT source_table) OVER (PARTITION BY film_key) = 1
UNION
SELECT source_table, row_no, 'bad_list'
FROM (SELECT source_table, row_no, unnest(lists) AS text FROM checked)
ANTI JOIN literal_lists USING (text)
UNION
SELECT 'films_nested', row_no, 'no_title' FROM typed_metadata WHERE coalesce(title, '') = ''
UNION
SELECT 'films_nested', row_no, 'bad_date' FROM typed_metadata WHERE release_year IS NULL
