WITH cells(source_table, column_name, cell) AS (
    SELECT 'films_flat', unnest(['duration', 'rating']), unnest([duration, rating])
    FROM (SELECT 1) LEFT JOIN films_flat ON true
    UNION ALL
    SELECT 'films_nested', unnest(['runtime', 'vote_average']), unnest([runtime, vote_average])
    FROM (SELECT 1) LEFT JOIN films_nested ON true
)
SELECT source_table, column_name,
    count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT *, if(isnan(cell), NULL, cell) AS x FROM cells)
GROUP BY ALL
