WITH counted AS (
    SELECT 'films_flat' AS source_table, column_name, unnest(tally) FROM (UNPIVOT (
        SELECT {
            row_count: count(*),
            missing_count: count(if(COLUMNS(*) IS NULL
                OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL)),
            blank_count: count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))
        } FROM films_flat
    ) ON COLUMNS(*) INTO NAME column_name VALUE tally)
    UNION ALL
    SELECT 'films_nested', column_name, unnest(tally) FROM (UNPIVOT (
        SELECT {
            row_count: count(*),
            missing_count: count(if(COLUMNS(*) IS NULL
                OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL)),
            blank_count: count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))
        } FROM films_nested
    ) ON COLUMNS(*) INTO NAME column_name VALUE tally)
    UNION ALL
    SELECT 'film_credits', column_name, unnest(tally) FROM (UNPIVOT (
        SELECT {
            row_count: count(*),
            missing_count: count(if(COLUMNS(*) IS NULL
                OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL)),
            blank_count: count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))
        } FROM film_credits
    ) ON COLUMNS(*) INTO NAME column_name VALUE tally)
)
SELECT source_table, counted.column_name, (ordinal_position - 1)::INT AS column_pos,
    row_count, missing_count, blank_count, missing_count / nullif(row_count, 0) AS missing_share
FROM counted JOIN information_schema.columns AS declared
    ON table_name = source_table AND declared.column_name = counted.column_name
