-- uses: study_claims
-- Every patient's plan and payment method with the most distinct claims since 2022.
SELECT patient_id, claims.plan_id, payment_method, count(DISTINCT claim_id) AS claim_count
FROM study_claims AS claims
LEFT JOIN payer_plans ON payer_plans.plan_id = claims.plan_id
    AND plan_source = if(feed = 'medical_b', 'plans_b', 'plans_a')
WHERE patient_id IS NOT NULL AND service_date >= DATE '2022-01-01'
GROUP BY patient_id, claims.plan_id, payment_method
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY claim_count DESC, claims.plan_id NULLS LAST, payment_method NULLS LAST) = 1
