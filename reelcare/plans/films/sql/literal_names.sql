-- uses: literal_lists, literal_records
-- All names and the directors' names of every readable list text, in list order.
SELECT text,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE list_pos IS NOT NULL), []) AS names,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE job = 'Director'), []) AS directors
FROM literal_lists LEFT JOIN literal_records USING (text)
GROUP BY text
