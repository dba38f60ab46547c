-- uses: film_catalog_final, film_country_labels
WITH flat AS (
    SELECT row_no, CASE
        WHEN (country IN ('USA', 'UK')) IS NOT TRUE THEN 'country'
        WHEN (title_year > 1970 AND NOT isnan(title_year)) IS NOT TRUE THEN 'year'
        WHEN (duration >= 74 AND NOT isnan(duration)) IS NOT TRUE THEN 'duration'
    END AS fate
    FROM films_flat
), nested AS (
    SELECT row_no, CASE
        WHEN (original_language = 'en') IS NOT TRUE THEN 'language'
        WHEN (release_year > 1970) IS NOT TRUE THEN 'year'
        WHEN (runtime >= 84 AND NOT isnan(runtime)) IS NOT TRUE THEN 'runtime'
        WHEN (country_label = 'USA') IS NOT TRUE THEN 'country'
        WHEN (title <> '') IS NOT TRUE THEN 'title'
        WHEN (film_key IN (SELECT film_key FROM typed_credits)) IS NOT TRUE THEN 'no_credits'
        WHEN row_no NOT IN (SELECT film_row FROM film_catalog_nested) THEN 'unusable'
    END AS fate
    FROM typed_metadata JOIN film_country_labels USING (row_no)
), file_rows AS (
    SELECT 'films_flat' AS source_table, row_no, film_catalog_flat.* EXCLUDE (row_pos)
    FROM film_catalog_flat JOIN (
        SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS row_pos
        FROM flat
        WHERE fate IS NULL
    ) USING (row_pos)
    UNION ALL
    SELECT 'films_nested', * EXCLUDE (credit_row) FROM film_catalog_nested
    QUALIFY credit_row = max(credit_row) OVER (PARTITION BY film_row)
), file_fates AS (
    SELECT source_table, row_no::VARCHAR AS source_row, movie_title, CASE
        WHEN row_number() OVER (PARTITION BY movie_title ORDER BY source_table DESC, row_no DESC)
            > 1 THEN 'replaced'
        WHEN '' NOT IN (movie_title, director_name, actor_1_name, actor_2_name, actor_3_name)
            AND genres <> '' AND title_year IS NOT NULL THEN 'published'
        ELSE 'incomplete'
    END AS fate
    FROM file_rows
), page_fates AS (
    SELECT 'film_pages', concat_ws('/', page_id, table_idx, row_idx), movie_title, CASE
        WHEN NOT is_whole THEN 'incomplete'
        WHEN movie_title IN (SELECT movie_title FROM file_fates WHERE fate = 'published')
            OR row_number() OVER (
                PARTITION BY movie_title, is_whole
                ORDER BY [title_year, page_id, table_idx, row_idx] DESC
            ) > 1 THEN 'replaced'
        ELSE 'published'
    END
    FROM (
        SELECT *, movie_title || director_name || actor_1_name || actor_2_name || actor_3_name
            || genres IS NOT NULL AS is_whole
        FROM film_catalog_scraped
    )
)
SELECT source_table, source_row, fate, if(fate = 'incomplete', NULL, row_pos) AS catalog_pos
FROM (FROM file_fates UNION ALL FROM page_fates) LEFT JOIN film_catalog_final USING (movie_title)
UNION ALL
SELECT 'films_flat', row_no::VARCHAR, fate, NULL FROM flat WHERE fate IS NOT NULL
UNION ALL
SELECT 'films_nested', row_no::VARCHAR, fate, NULL FROM nested WHERE fate IS NOT NULL
