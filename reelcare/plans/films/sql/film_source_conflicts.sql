-- uses: last_flat_films, last_nested_films
WITH flat AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM last_flat_films)
    ON COLUMNS(* EXCLUDE (movie_title)) INTO NAME column_name VALUE flat_value
), nested AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM last_nested_films)
    ON COLUMNS(* EXCLUDE (movie_title)) INTO NAME column_name VALUE nested_value
)
SELECT movie_title, column_name, flat_value, nested_value,
    nested_value = ' ' AND flat_value <> 'unknown' AS loses_value
FROM flat JOIN nested USING (movie_title, column_name)
WHERE flat_value <> nested_value AND NOT (
    column_name = 'genres'
    AND list_has_all(string_split(flat_value || ' ', ' '), string_split(nested_value, ' '))
    AND list_has_all(string_split(nested_value || ' ', ' '), string_split(flat_value, ' '))
)
