WITH RECURSIVE contacts AS (
    SELECT patient_id, born, phone, nullif(lower(e.trimmed), '') AS mail,
           nullif(lower(i.trimmed), '') AS cover
    FROM typed_patients
    LEFT JOIN readings e ON e.raw_value = email
    LEFT JOIN readings i ON i.raw_value = insurance_number
    WHERE patient_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.patient_id AS here, b.patient_id AS there
    FROM contacts a JOIN contacts b USING (born)
    WHERE a.phone = b.phone OR a.mail = b.mail OR a.cover = b.cover
), reached AS (
    SELECT DISTINCT patient_id, patient_id AS other FROM contacts
    UNION SELECT patient_id, there FROM reached JOIN links ON here = other
)
SELECT patient_id, min(other) AS person_id, count(*) AS cluster_size
FROM reached
GROUP BY patient_id
