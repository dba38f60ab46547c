-- uses: patient_eligibility
SELECT final_plan, focus_status, rival_status, opt_in,
    count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (WHERE final_eligible = 1) AS eligible_count,
    count(DISTINCT patient_id) FILTER (WHERE final_eligible = 1 AND rx_focus = 1) AS treated_count,
    treated_count / nullif(eligible_count, 0) AS treated_share
FROM patient_eligibility
WHERE patient_id IS NOT NULL
GROUP BY final_plan, focus_status, rival_status, opt_in
