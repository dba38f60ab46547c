WITH numbered AS (
    SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_pos,
        row_no, film_id, title, production_countries
    FROM films_nested
)
SELECT 'head' AS excerpt, * FROM numbered WHERE row_pos < 4
UNION ALL
SELECT 'tail', * FROM numbered WHERE row_pos >= (SELECT count(*) - 2 FROM films_nested)
UNION ALL
SELECT 'slice', * FROM numbered WHERE row_pos BETWEEN 10 AND 14
