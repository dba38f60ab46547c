WITH unlisted AS (
    SELECT code, count(*) AS row_count, count(DISTINCT patient_id) AS patient_count
    FROM claims ANTI JOIN code_lists USING (code)
    WHERE code IS NOT NULL
    GROUP BY code
)
SELECT unlisted.*, min(listed.code) AS suggested_code
FROM unlisted
LEFT JOIN code_lists AS listed ON ltrim(regexp_replace(upper(listed.code), '[. ]', '', 'g'), '0')
    = ltrim(regexp_replace(upper(unlisted.code), '[. ]', '', 'g'), '0')
GROUP BY ALL
