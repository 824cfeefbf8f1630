SELECT * FROM clean_appointments
