-- uses: typed_metadata, literal_records
WITH films AS (
    SELECT *, count(*) OVER (PARTITION BY release_year) AS all_films
    FROM (FROM typed_metadata QUALIFY row_no = max(row_no) OVER (PARTITION BY film_key))
    WHERE film_key IS NOT NULL AND release_year IS NOT NULL
), counted AS (
    SELECT release_year, name AS genre, count(*) AS film_count,
        count(*) / any_value(all_films) AS year_share,
        sum(rating * vote_count) / sum(vote_count)
            FILTER (WHERE rating IS NOT NULL) AS weighted_rating
    FROM films JOIN (SELECT DISTINCT text, name FROM literal_records) ON text = genres
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.film_count - coalesce(earlier.film_count, 0) AS count_change
FROM counted AS this
LEFT JOIN counted AS earlier
    ON earlier.genre = this.genre AND earlier.release_year = this.release_year - 1
