-- uses: similar_films_all
-- varies: extended_lists is similar_films_all with extended_year_limit as year_limit
SELECT movie_title, place,
    CASE WHEN old.score IS NULL THEN 'insert' WHEN new.score IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    old.similar_title AS old_title, new.similar_title AS new_title,
    old.score AS old_score, new.score AS new_score
FROM similar_films_all AS old FULL JOIN extended_lists AS new USING (movie_title, place)
WHERE old_title IS DISTINCT FROM new_title OR round(old_score, 9) <> round(new_score, 9)
