SELECT doctor_id, first_name || ' ' || last_name AS doctor_name FROM clean_doctors
