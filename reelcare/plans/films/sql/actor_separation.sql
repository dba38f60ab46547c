-- uses: film_casts
WITH RECURSIVE actors AS (
    SELECT name, count(*) AS film_count FROM film_casts GROUP BY name
), reached(name, separation) USING KEY (name) AS (
    (SELECT name, 0 FROM actors ORDER BY film_count DESC, name LIMIT 1)
    UNION ALL
    SELECT DISTINCT costar.name, reached.separation + 1
    FROM reached
    JOIN film_casts AS own ON own.name = reached.name
    JOIN film_casts AS costar ON costar.film_id = own.film_id
    WHERE costar.name NOT IN (SELECT name FROM recurring.reached)
)
SELECT name AS actor_name, film_count, separation FROM actors LEFT JOIN reached USING (name)
