SELECT b.*, strftime(bill_date, '%Y-%m') AS month, treatment_type, appointment_id, doctor_id,
       specialization, hospital_branch, insurance_provider
FROM clean_billing b
LEFT JOIN (
    SELECT treatment_id,
           if(count(DISTINCT treatment_type) = 1, max(treatment_type), NULL) AS treatment_type,
           if(count(DISTINCT appointment_id) = 1, max(appointment_id), NULL) AS appointment_id
    FROM clean_treatments GROUP BY treatment_id
) USING (treatment_id)
LEFT JOIN (
    SELECT appointment_id, max(doctor_id) AS doctor_id
    FROM clean_appointments GROUP BY appointment_id HAVING count(DISTINCT doctor_id) = 1
) USING (appointment_id)
LEFT JOIN doctor_facts USING (doctor_id)
LEFT JOIN (
    SELECT patient_id, max(insurance_provider) AS insurance_provider
    FROM clean_patients GROUP BY patient_id HAVING count(DISTINCT insurance_provider) = 1
) USING (patient_id)
