SELECT b.*, first_name AS patient_first_name, last_name AS patient_last_name, date_of_birth, gender
FROM clean_billing b LEFT JOIN clean_patients USING (patient_id)
