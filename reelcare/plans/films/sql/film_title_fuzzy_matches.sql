-- uses: typed_metadata
-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
WITH flat AS (
    SELECT DISTINCT trim(lower(movie_title), ' ' || chr(160)) AS flat_title,
        try_cast(trunc(title_year) AS INT) AS flat_year
    FROM films_flat
    WHERE length(flat_title) >= 8 AND flat_year IS NOT NULL
), nested AS (
    SELECT DISTINCT trim(lower(title), ' ' || chr(160)) AS nested_title, release_year AS nested_year
    FROM typed_metadata
    WHERE length(nested_title) >= 8 AND release_year IS NOT NULL
), pairs AS (
    SELECT *, array_to_string(list_transform(
        string_split(flat_title || nested_title, ''),
        lambda letter: chr(list_position(
            list_sort(list_distinct(string_split(flat_title || nested_title, ''))), letter))
    ), '') AS respelt
    FROM (FROM flat WHERE flat_title NOT IN (SELECT nested_title FROM nested))
    JOIN nested ON nested_year BETWEEN flat_year - 1 AND flat_year + 1
    WHERE abs(length(flat_title) - length(nested_title)) <= 2
        AND levenshtein(flat_title, nested_title) <= 8
)
SELECT flat_title, flat_year, nested_title, nested_year,
    levenshtein(respelt[:length(flat_title)], respelt[length(flat_title) + 1:])::INT
        AS edit_distance
FROM pairs
WHERE edit_distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY flat_title, flat_year
    ORDER BY edit_distance, abs(flat_year - nested_year), nested_title, nested_year) = 1
