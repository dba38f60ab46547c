-- Sets grow by one code at a time, and only frequent ones grow further.
WITH RECURSIVE diagnoses AS (
    SELECT *, count(DISTINCT patient_id) OVER () AS patients FROM (
        SELECT DISTINCT patient_id, code
        FROM claims JOIN code_lists USING (code)
        WHERE list_name = 'diagnosis_dim' AND patient_id IS NOT NULL
    )
), held AS (
    SELECT DISTINCT patient_id, []::VARCHAR[] AS codes, patients FROM diagnoses
    UNION ALL
    SELECT held.patient_id, list_append(codes, code), held.patients
    FROM held JOIN diagnoses ON diagnoses.patient_id = held.patient_id
    WHERE len(codes) = 0 OR code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, code) * 50 >= greatest(held.patients, 250)
)
SELECT array_to_string(codes, ',') AS code_set, len(codes)::INT AS set_size,
    count(*) AS patient_count, count(*) / any_value(patients) AS support
FROM held
WHERE len(codes) > 1
GROUP BY codes
