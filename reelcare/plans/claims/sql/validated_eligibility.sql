-- varies: accepted_month is patient_eligibility with accepted_claims as study_claims
SELECT * FROM accepted_month
