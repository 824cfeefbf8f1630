SELECT patient_id, b.* EXCLUDE (patient_id),
       appointment_id, doctor_id, appointment_date, status, reason_for_visit
FROM clean_billing b LEFT JOIN clean_appointments USING (patient_id)
