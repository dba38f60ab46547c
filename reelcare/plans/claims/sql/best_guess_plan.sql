-- uses: most_claimed_plans, patient_cohort_flags
FROM most_claimed_plans SEMI JOIN patient_cohort_flags USING (patient_id)
