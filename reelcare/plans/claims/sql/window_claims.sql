-- uses: study_claims
-- The claims of the 730 days up to the first pharmacy feed's latest service date.
SELECT *
FROM study_claims
WHERE (SELECT max(service_date) FROM study_claims WHERE feed = 'pharmacy_a') - service_date
    BETWEEN 0 AND 730
