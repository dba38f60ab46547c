-- uses: literal_records
SELECT row_no, list_kind, list_pos, film_id, name AS person_name, character_name, job, credited
FROM (
    SELECT row_no, film_id,
        unnest(['cast', 'crew']) AS list_kind, unnest([cast_list, crew_list]) AS text
    FROM film_credits
) JOIN literal_records USING (text)
