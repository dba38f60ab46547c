WITH hits AS (
    SELECT search_title, movie_id, if(json_valid(body), body, NULL) AS document
    FROM film_lookups
    QUALIFY row_number() OVER (
        PARTITION BY search_title ORDER BY hit_rank, movie_id, body NULLS LAST) = 1
)
SELECT search_title, movie_id, CASE WHEN json_array_length(document, '$.genres') > 0 THEN
    coalesce(array_to_string(list_filter(
        json_extract_string(document, '$.genres[*].name'), lambda name: name <> 'TV Movie'
    ), ' '), '')
END AS genres
FROM hits
