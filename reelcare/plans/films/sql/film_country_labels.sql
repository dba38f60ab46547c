-- uses: literal_names
WITH matched AS (
    SELECT row_no, list_filter(names, lambda name: name = 'United States of America') AS matches
    FROM films_nested LEFT JOIN literal_names ON text = production_countries
)
SELECT row_no,
    if(len(matches) = 0, ' ', rtrim(repeat('USA ', len(matches)))) AS country_label
FROM matched
