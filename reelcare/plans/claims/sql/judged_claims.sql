-- Every claim row with the first reason to quarantine it, or else 'accepted'.
SELECT *, CASE
    WHEN patient_id IS NULL OR patient_id = '' THEN 'no_patient'
    WHEN service_date IS NULL OR service_date = DATE '1900-01-01' THEN 'no_date'
    WHEN service_date > loaded_at::DATE THEN 'future_date'
    WHEN code IS NULL OR code = '' THEN 'no_code'
    WHEN plan_id IS NOT NULL AND NOT EXISTS (
        FROM payer_plans
        WHERE payer_plans.plan_id = claims.plan_id
            AND plan_source = if(feed = 'medical_b', 'plans_b', 'plans_a')
    ) THEN 'unknown_plan'
    ELSE 'accepted'
END AS verdict
FROM claims
