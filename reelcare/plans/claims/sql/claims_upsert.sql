SELECT feed, claim_id, line_no, patient_id, person_id, plan_id, service_date, code, loaded_at,
    min(loaded_at) OVER (PARTITION BY feed, claim_id, line_no) AS first_loaded_at
FROM claims
QUALIFY row_number() OVER (
    PARTITION BY feed, claim_id, line_no
    ORDER BY loaded_at DESC, patient_id NULLS LAST, person_id NULLS LAST, plan_id NULLS LAST,
        service_date NULLS LAST, code NULLS LAST) = 1
