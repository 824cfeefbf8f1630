SELECT * FROM clean_treatments WHERE treatment_id IS NOT NULL AND appointment_id IS NOT NULL
