-- uses: literal_lists
-- The records of every readable list text, by position, with their decoded values.
WITH tokens AS (
    SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM literal_lists
), placed AS (
    SELECT text, token,
        (count(*) FILTER (WHERE token = '{') OVER in_order - 1)::INT AS list_pos,
        if(lag(token) OVER in_order = ':', (lag(token, 2) OVER in_order)[2:-2], NULL) AS field
    FROM tokens
    WINDOW in_order AS (PARTITION BY text ORDER BY token_no)
), decoded AS (
    SELECT text, list_pos, field, CASE
        WHEN token = 'None' THEN NULL
        WHEN token[1] NOT IN ('"', chr(39)) THEN token
        ELSE coalesce(array_to_string(list_transform(
            regexp_extract_all(token[2:-2], '\\x..|\\u....|\\U........|\\.|[^\\]+'),
            lambda piece: CASE
                WHEN piece[1] <> '\' THEN piece
                WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
                ELSE translate(piece[2], 'tnr', chr(9) || chr(10) || chr(13))
            END), ''), '')
    END AS content
    FROM placed
    WHERE token = '{' OR field IS NOT NULL
)
SELECT text, list_pos,
    max(content) FILTER (WHERE field = 'name') AS name,
    max(content) FILTER (WHERE field = 'character') AS character_name,
    max(content) FILTER (WHERE field = 'job') AS job,
    max(content) FILTER (WHERE field = 'credited') = 'True' AS credited
FROM decoded
GROUP BY text, list_pos
