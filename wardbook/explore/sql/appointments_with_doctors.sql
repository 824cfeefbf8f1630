SELECT * FROM clean_appointments LEFT JOIN doctor_directory USING (doctor_id)
