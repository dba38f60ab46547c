-- The dated claims with each injectable brand that their code has.
SELECT claims.*, brand
FROM claims JOIN code_lists USING (code)
WHERE list_name = 'drugs_a' AND brand IN ('QUORVA', 'WEMBRAL', 'SKELDOR')
    AND service_date IS NOT NULL
