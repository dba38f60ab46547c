-- uses: film_catalog_flat, film_catalog_nested, film_catalog_scraped
WITH listed AS (
    SELECT 'flat' AS origin, [row_pos] AS row_order, genres FROM film_catalog_flat
    UNION ALL
    SELECT 'nested', [film_row, credit_row], genres FROM film_catalog_nested
    UNION ALL
    SELECT 'scraped', [title_year, page_id, table_idx, row_idx], genres FROM film_catalog_scraped
), tokens AS (
    SELECT origin, row_order, generate_subscripts(pieces, 1) AS piece, unnest(pieces) AS token
    FROM (SELECT *, coalesce(string_split(genres, ' '), [' ']) AS pieces FROM listed)
)
SELECT origin, token,
    row_number() OVER (PARTITION BY origin
        ORDER BY min(list_append(row_order, piece)))::INT AS place,
    count(*) AS occurrences
FROM tokens
GROUP BY origin, token
