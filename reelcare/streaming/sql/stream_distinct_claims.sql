SELECT DISTINCT claim_id, patient_id, plan_id, service_date
FROM claims
WHERE service_date >= DATE '2022-01-01'
