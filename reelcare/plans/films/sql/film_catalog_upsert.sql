-- uses: last_flat_films, last_nested_films
SELECT delivered.*, CASE
    WHEN held.movie_title IS NULL THEN 'inserted'
    WHEN held = delivered THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM last_nested_films AS delivered
LEFT JOIN last_flat_films AS held ON held.movie_title = delivered.movie_title
UNION ALL
SELECT *, 'kept' FROM last_flat_films ANTI JOIN last_nested_films USING (movie_title)
WHERE movie_title <> ''
