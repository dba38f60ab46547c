-- uses: typed_metadata, literal_names
WITH tested AS (
    SELECT 'films_flat' AS source_table, [
        true,
        country IN ('USA', 'UK'),
        title_year > 1970 AND NOT isnan(title_year),
        duration >= 74 AND NOT isnan(duration)
    ] AS tests
    FROM films_flat
    UNION ALL
    SELECT 'films_nested', [
        true,
        original_language = 'en',
        release_year > 1970,
        runtime >= 84 AND NOT isnan(runtime),
        len(list_filter(names, lambda name: name = 'United States of America')) = 1,
        title <> ''
    ]
    FROM typed_metadata LEFT JOIN literal_names ON text = production_countries
), steps AS (
    SELECT source_table, (generate_subscripts(names, 1) - 1)::INT AS step_no,
        unnest(names) AS step_name
    FROM (VALUES
        ('films_flat', ['read', 'country', 'year', 'duration']),
        ('films_nested', ['read', 'language', 'year', 'runtime', 'country', 'title'])
    ) AS sources(source_table, names)
), counted AS (
    SELECT source_table, step_no, step_name,
        count(*) FILTER (WHERE len(list_filter(tests[:step_no + 1], lambda ok: ok)) > step_no)
            AS rows_left
    FROM steps LEFT JOIN tested USING (source_table)
    GROUP BY ALL
)
SELECT *,
    coalesce(lag(rows_left) OVER (PARTITION BY source_table ORDER BY step_no) - rows_left, 0)
        AS rows_removed
FROM counted
