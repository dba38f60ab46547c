WITH cells(source_table, column_name, cell) AS (
    SELECT 'films_flat', 'movie_title', movie_title FROM (SELECT 1) LEFT JOIN films_flat ON true
    UNION ALL
    SELECT 'films_nested', unnest(['film_id', 'title']), unnest([film_id, title])
    FROM (SELECT 1) LEFT JOIN films_nested ON true
    UNION ALL
    SELECT 'film_credits', 'film_id', film_id FROM (SELECT 1) LEFT JOIN film_credits ON true
)
SELECT source_table, column_name,
    sum(frequency)::BIGINT AS value_count, count(cell) AS distinct_count,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
        nullif(max(frequency), 0) AS top_frequency
FROM (SELECT *, count(cell) AS frequency FROM cells GROUP BY ALL)
GROUP BY ALL
