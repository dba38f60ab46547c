-- The inside of each table of each page, with comments removed.
WITH pages AS (
    SELECT page_id, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b[^>]*>(.*?)</table>', 1
    ) AS found
    FROM film_pages
)
SELECT page_id, (generate_subscripts(found, 1) - 1)::INT AS table_idx, unnest(found) AS markup
FROM pages
