-- uses: claim_cohort_flags
SELECT patient_id, person_id, max(COLUMNS('^[rdp]x_')) FROM claim_cohort_flags GROUP BY ALL
