-- The spellings of the two diabetes types. Type 2 wins where both occur.
WITH spellings(label, spelling) AS (
    SELECT 'TYPE 2', unnest(['TYPE2', 'TYPE 2 ', 'TYPE II ', 'TYPEII ', 'TYPE||', 'TYPE || '])
    UNION ALL
    SELECT 'TYPE 1', unnest(['TYPE1', 'TYPE 1 ', 'TYPE I ', 'TYPEI', 'TYPE|', 'TYPE | '])
), texts AS (
    SELECT code, description, upper(description) AS capitals
    FROM code_lists
    WHERE list_name = 'diagnosis_text'
)
SELECT code, description, coalesce(max(label), 'OTHERS') AS type_label
FROM texts
LEFT JOIN spellings ON contains(capitals, spelling)
    AND contains(capitals, 'DIABETES') AND NOT contains(capitals, 'UNSPECIFIED TYPE')
GROUP BY code, description
