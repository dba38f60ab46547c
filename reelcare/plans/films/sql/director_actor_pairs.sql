-- uses: typed_metadata, typed_credits, literal_records
WITH credits AS (
    FROM typed_credits WHERE film_key IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY film_key)
), films AS (
    FROM typed_metadata QUALIFY row_no = max(row_no) OVER (PARTITION BY film_key)
), joint AS (
    SELECT DISTINCT film_key, director.name AS director_name, actor.name AS actor_name
    FROM credits
    JOIN literal_records AS director ON director.text = crew_list AND director.job = 'Director'
    JOIN literal_records AS actor ON actor.text = cast_list
    WHERE director.name <> actor.name
)
SELECT director_name, actor_name, count(*) AS film_count,
    min(release_year) AS first_year, max(release_year) AS last_year, avg(rating) AS mean_rating
FROM joint LEFT JOIN films USING (film_key)
GROUP BY ALL
HAVING film_count > 1
