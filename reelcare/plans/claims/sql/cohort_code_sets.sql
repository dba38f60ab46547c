-- uses: diagnosis_type_labels, pregnancy_codes
WITH labelled AS (
    SELECT code, unnest(CASE list_name
        WHEN 'drugs_a' THEN [
            'rx_any',
            if(brand IN ('QUORVA', 'WEMBRAL', 'SKELDOR'), 'rx_injectable', NULL),
            if(brand = 'QUORVA', 'rx_focus', NULL),
            if(brand IN ('WEMBRAL', 'SKELDOR'), 'rx_other_injectable', NULL),
            if(is_branded = 'Y' AND brand NOT IN ('QUORVA', 'WEMBRAL', 'SKELDOR'),
                'rx_oral_branded', NULL),
            if(is_branded = 'N', 'rx_generic', NULL)]
        WHEN 'drugs_b' THEN [
            if(drug_class = 'GLP1', 'rx_glp1', NULL),
            if(patient_type = 'TYPE 2' AND drug_class NOT IN ('GLUCAGON_MKT', 'OTHERS'),
                'rx_t2d', NULL),
            if(brand = 'MORVUND', 'rx_brand_b1', NULL),
            if(brand = 'OXTHEL', 'rx_brand_b2', NULL)]
        WHEN 'diagnosis_list' THEN ['dx_obesity']
        WHEN 'diagnosis_dim' THEN [if(code IN (FROM pregnancy_codes), 'dx_obesity', NULL)]
        WHEN 'procedure_list' THEN ['px_obesity']
    END) AS cohort
    FROM code_lists
)
SELECT cohort, code FROM labelled WHERE cohort IS NOT NULL
UNION
SELECT 'dx_t2d', code FROM diagnosis_type_labels WHERE type_label = 'TYPE 2' AND code NOT LIKE 'O%'
