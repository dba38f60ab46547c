-- uses: catalog_features
WITH scored AS (
    SELECT a.movie_title, b.movie_title AS similar_title, count(*)::INT AS shared,
        count(*) / sqrt(any_value(a.features * b.features)) AS score,
        any_value(abs(a.title_year - b.title_year)) AS years_apart
    FROM catalog_features AS a JOIN catalog_features AS b USING (kind, feature)
    WHERE a.movie_title <> b.movie_title
    GROUP BY 1, 2
    HAVING bool_or(kind <> 'genre')
)
SELECT movie_title,
    row_number() OVER (
        PARTITION BY movie_title ORDER BY round(score, 9) DESC, years_apart, similar_title
    )::INT AS place,
    similar_title, shared, score
FROM scored
QUALIFY place <= 5
