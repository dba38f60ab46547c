WITH RECURSIVE teams AS (
    SELECT DISTINCT row_no,
        unnest([director_name, actor_1_name, actor_2_name, actor_3_name]) AS name
    FROM films_flat
), links AS (
    SELECT a.row_no, b.row_no AS linked
    FROM teams AS a JOIN teams AS b USING (name)
    WHERE name <> ''
    GROUP BY ALL
    HAVING count(*) > 1
), reached AS (
    SELECT row_no AS origin, row_no FROM films_flat
    UNION
    SELECT origin, linked FROM reached JOIN links USING (row_no)
)
SELECT origin AS row_no, min(reached.row_no) AS series_id, count(*) AS series_size
FROM reached
GROUP BY origin
