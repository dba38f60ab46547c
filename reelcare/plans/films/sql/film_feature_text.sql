-- uses: film_catalog_final
SELECT movie_title,
    actor_1_name || ' ' || actor_2_name || ' ' || actor_3_name || ' ' || genres AS feature_text,
    len(regexp_extract_all(feature_text, '[^ ]+'))::INT AS word_count
FROM film_catalog_final
