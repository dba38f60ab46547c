-- uses: patient_cohort_flags, best_guess_plan
WITH register AS (
    SELECT lpad(patient_id, 15, '0') AS padded_id,
        coalesce(frequent_plan_y0, frequent_plan_y1, frequent_plan_y2) AS recorded_plan
    FROM patient_ref
)
SELECT flags.patient_id, person_id, recorded_plan,
    listed.payment_method AS recorded_method,
    guess.payment_method AS guessed_method,
    coalesce(listed.payment_method, guess.payment_method) AS final_method,
    coalesce(recorded_plan, guess.plan_id) AS final_plan
FROM patient_cohort_flags AS flags
LEFT JOIN best_guess_plan AS guess ON guess.patient_id = flags.patient_id
LEFT JOIN register ON padded_id = lpad(flags.patient_id, 15, '0')
LEFT JOIN payer_plans AS listed ON listed.plan_id = recorded_plan AND plan_source = 'plans_a'
