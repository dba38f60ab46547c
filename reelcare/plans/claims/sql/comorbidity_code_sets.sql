-- uses: pregnancy_codes
SELECT DISTINCT CASE
    WHEN list_name = 'comorbidity_codes' AND code_group IN ('DX_CV', 'DX_OSA', 'DX_HYP', 'DX_DYS')
        THEN 'comorbid'
    WHEN list_name = 'diagnosis_list' THEN CASE
        WHEN code IN ('E66.0', 'E66.09', 'E66.1', 'E66.8', 'E66.9') THEN 'induced'
        WHEN code IN ('E66.01', 'E66.2') THEN 'morbid'
        WHEN code = 'E66' THEN 'overweight'
        WHEN code IN ('Z68.53', 'Z68.54') THEN 'pediatric'
    END
    WHEN list_name = 'diagnosis_dim' AND code IN (FROM pregnancy_codes)
        AND code NOT IN (SELECT code FROM code_lists WHERE list_name = 'diagnosis_list')
        THEN 'preg_bariatric'
END AS cohort, code
FROM code_lists
WHERE cohort IS NOT NULL
