WITH RECURSIVE identities AS (
    SELECT DISTINCT patient_id, person_id FROM claims WHERE patient_id IS NOT NULL
), reached AS (
    SELECT patient_id AS origin, patient_id FROM identities
    UNION
    SELECT origin, other.patient_id
    FROM reached
    JOIN identities AS own ON own.patient_id = reached.patient_id
    JOIN identities AS other ON other.person_id = own.person_id
)
SELECT origin AS patient_id, min(reached.patient_id) AS cluster_id,
    count(DISTINCT reached.patient_id) AS patient_count, count(DISTINCT person_id) AS person_count
FROM reached JOIN identities USING (patient_id)
GROUP BY origin
