-- uses: film_casts
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS names FROM film_casts QUALIFY names >= 3
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*)::INT AS shared_names,
    count(*) / (any_value(a.names + b.names) - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.name = b.name AND a.film_id < b.film_id
GROUP BY 1, 2
HAVING jaccard >= 0.5
