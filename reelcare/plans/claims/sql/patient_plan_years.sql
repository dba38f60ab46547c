WITH plans AS (
    SELECT patient_id, year(service_date)::INT AS service_year, plan_id,
        count(DISTINCT claim_id) AS claim_count, max(service_date) AS latest
    FROM claims
    WHERE feed IN ('pharmacy_a', 'pharmacy_b')
        AND patient_id IS NOT NULL AND plan_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT patient_id, service_year,
        first(plan_id ORDER BY claim_count DESC, plan_id) AS frequent_plan,
        max(claim_count) AS frequent_claims,
        first(plan_id ORDER BY latest DESC, plan_id) AS recent_plan
    FROM plans
    GROUP BY ALL
)
SELECT this.*, this.frequent_plan <> earlier.frequent_plan AS plan_changed
FROM years AS this
LEFT JOIN years AS earlier
    ON earlier.patient_id = this.patient_id AND earlier.service_year = this.service_year - 1
