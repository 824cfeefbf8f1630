SELECT doctor_id, first_name AS doctor_first_name, last_name AS doctor_last_name, specialization
FROM clean_doctors
