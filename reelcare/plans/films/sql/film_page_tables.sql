-- uses: page_markup, page_grids
WITH data_rows AS (
    SELECT page_id, table_idx,
        unnest(range(1, len(regexp_extract_all(markup, '(?i)<tr\b'))))::INT AS row_no
    FROM page_markup
), headers AS (
    SELECT page_id, table_idx, col_idx, content AS header FROM page_grids WHERE row_no = 0
)
SELECT page_id, table_idx, row_no - 1 AS row_idx, col_idx, header, content AS cell_text
FROM data_rows
JOIN headers USING (page_id, table_idx)
LEFT JOIN page_grids USING (page_id, table_idx, row_no, col_idx)
