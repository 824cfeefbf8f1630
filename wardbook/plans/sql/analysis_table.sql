SELECT b.*, a.appointment_id, a.doctor_id, a.appointment_date, a.status, a.reason_for_visit,
       d.first_name AS doctor_first_name, d.last_name AS doctor_last_name, d.specialization,
       p.first_name AS patient_first_name, p.last_name AS patient_last_name,
       p.date_of_birth, p.gender, t.treatment_date, t.treatment_type,
       strftime(b.bill_date, '%Y-%m') AS month, p.age
FROM clean_billing b
LEFT JOIN clean_appointments a ON a.patient_id = b.patient_id
LEFT JOIN clean_doctors d ON d.doctor_id IS NOT DISTINCT FROM a.doctor_id
LEFT JOIN aged_patients p ON p.patient_id = b.patient_id
LEFT JOIN clean_treatments t ON t.treatment_id = b.treatment_id
