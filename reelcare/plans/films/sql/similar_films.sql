-- uses: film_catalog_final, catalog_features, typed_metadata
WITH rated AS (
    FROM catalog_features LEFT JOIN (
        SELECT lower(title) AS movie_title, max(rating) AS rating FROM typed_metadata GROUP BY 1
    ) USING (movie_title)
), scored AS (
    SELECT a.movie_title AS seed_title, b.movie_title,
        count(*) / sqrt(any_value(a.features * b.features))
            + 0.1::DOUBLE / (1 + any_value(abs(a.title_year - b.title_year)))
            + coalesce(0.1::DOUBLE / (1 + any_value(abs(a.rating - b.rating))), 0) AS score
    FROM rated AS a JOIN rated AS b USING (kind, feature)
    WHERE a.movie_title <> b.movie_title
        AND a.movie_title IN (SELECT min(movie_title) FROM film_catalog_final GROUP BY title_year)
    GROUP BY 1, 2
)
SELECT seed_title,
    row_number() OVER (
        PARTITION BY seed_title ORDER BY round(score, 9) DESC, movie_title
    )::INT AS place,
    movie_title, score
FROM scored
QUALIFY place <= 10
