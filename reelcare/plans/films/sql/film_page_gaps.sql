-- uses: wanted_page_tables, page_markup, page_grids
WITH headers AS (
    SELECT page_id, table_idx, content FROM page_grids WHERE row_no = 0
), needed AS (
    SELECT *, unnest(['Title', 'Cast and crew']) AS content,
        unnest(['no_title_header', 'no_credit_header']) AS gap
    FROM wanted_page_tables SEMI JOIN page_markup USING (page_id, table_idx)
)
SELECT page_id, list_year, table_idx, gap
FROM needed ANTI JOIN headers USING (page_id, table_idx, content)
UNION ALL
SELECT *, 'no_table' FROM wanted_page_tables ANTI JOIN page_markup USING (page_id, table_idx)
