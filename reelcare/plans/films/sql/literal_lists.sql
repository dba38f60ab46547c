-- Every distinct readable list text, with its tokens. A text is readable if its tokens, each
-- value written as v, spell one list of records.
WITH texts AS (
    SELECT unnest([genres, production_countries]) AS text FROM films_nested
    UNION
    SELECT unnest([cast_list, crew_list]) FROM film_credits
), tokenised AS (
    SELECT text, regexp_extract_all(
        text, $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"|None|True|False|-?\d+(?:\.\d+)?|\S$$
    ) AS tokens
    FROM texts
)
SELECT text, tokens
FROM tokenised
WHERE regexp_full_match(
    array_to_string(list_transform(tokens, lambda token: CASE
        WHEN length(token) > 1 OR token BETWEEN '0' AND '9' THEN 'v'
        WHEN token = 'v' THEN '?'
        ELSE token
    END), ''),
    '\[(\{(v:v,)*(v:v)?\},)*(\{(v:v,)*(v:v)?\})?\]'
)
