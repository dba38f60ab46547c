-- uses: page_markup
-- The text at each position of each table, header row included. Cells are placed one by one in
-- the first free column of their row. Only the common named entities are decoded.
WITH RECURSIVE table_rows AS (
    SELECT page_id, table_idx, generate_subscripts(found, 1) - 1 AS row_no, unnest(found) AS markup
    FROM (SELECT *, regexp_extract_all(markup, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS found
        FROM page_markup)
), raw_cells AS (
    SELECT page_id, table_idx, row_no, generate_subscripts(found, 1) AS nth, unnest(found) AS markup
    FROM (SELECT *, regexp_extract_all(markup, '(?is)<t[dh]\b.*?</t[dh]>') AS found FROM table_rows)
), cells AS (
    SELECT page_id, table_idx, row_no,
        row_number() OVER (PARTITION BY page_id, table_idx ORDER BY row_no, nth) AS cell_no,
        coalesce(try_cast(regexp_extract(markup, '(?i)^[^>]* rowspan=\D?(\d+)', 1) AS INT), 1)
            AS height,
        coalesce(try_cast(regexp_extract(markup, '(?i)^[^>]* colspan=\D?(\d+)', 1) AS INT), 1)
            AS width,
        regexp_replace(
            regexp_replace(markup, '(?i)<br\b[^>]*>', ' ', 'g'),
            $$<("[^"]*"|'[^']*'|[^>])*>$$, '', 'g'
        ) AS encoded
    FROM raw_cells
), placed AS (
    SELECT page_id, table_idx, 0::BIGINT AS cell_no, []::BIGINT[][] AS own,
        []::BIGINT[][] AS earlier
    FROM page_markup
    UNION ALL
    SELECT page_id, table_idx, cell_no,
        list_transform(range(height * width), lambda i: [row_no + i // width, free + i % width]),
        taken
    FROM (
        SELECT cell.*,
            list_filter(placed.earlier || placed.own, lambda spot: spot[1] >= cell.row_no) AS taken,
            list_filter(
                range(len(placed.earlier || placed.own) + 1),
                lambda col: NOT list_contains(placed.earlier || placed.own, [cell.row_no, col])
            )[1] AS free
        FROM placed JOIN cells AS cell
            ON cell.page_id = placed.page_id AND cell.table_idx = placed.table_idx
            AND cell.cell_no = placed.cell_no + 1
    )
), texts AS (
    SELECT page_id, table_idx, cell_no, array_to_string(list_transform(
        regexp_extract_all(encoded, '&#?\w+;|[^&]+|&'),
        lambda piece: CASE
            WHEN piece LIKE '&#x%' THEN chr(('0x' || piece[4:-2])::INT)
            WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
            ELSE coalesce(chr(MAP {
                '&amp;': 38, '&lt;': 60, '&gt;': 62, '&quot;': 34, '&apos;': 39,
                '&nbsp;': 160, '&middot;': 183
            }[piece]), piece)
        END), '') AS decoded
    FROM cells
)
SELECT page_id, table_idx, spot[1]::INT AS row_no, spot[2]::INT AS col_idx,
    nullif(trim(regexp_replace(decoded, '\s+', ' ', 'g'), ' '), '') AS content
FROM (SELECT page_id, table_idx, cell_no, unnest(own) AS spot FROM placed)
JOIN texts USING (page_id, table_idx, cell_no)
