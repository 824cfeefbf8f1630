WITH latest AS (
    SELECT person_id, name, value
    FROM (
        SELECT * FROM typed_patients JOIN patient_identity_clusters USING (patient_id)
    ) UNPIVOT (value FOR name IN (
        first_name, last_name, gender, date_of_birth, contact_number, address,
        insurance_provider, insurance_number, email
    ))
    QUALIFY row_number() OVER (
        PARTITION BY person_id, name
        ORDER BY registered DESC NULLS LAST, patient_id DESC, value DESC
    ) = 1
)
SELECT *
FROM (
    SELECT person_id, count(DISTINCT patient_id) AS num_ids, min(registered) AS first_registered
    FROM typed_patients JOIN patient_identity_clusters USING (patient_id)
    GROUP BY person_id
)
LEFT JOIN (
    SELECT * FROM latest PIVOT (max(value) FOR name IN (
        'first_name', 'last_name', 'gender', 'date_of_birth', 'contact_number', 'address',
        'insurance_provider', 'insurance_number', 'email'
    ))
) USING (person_id)
