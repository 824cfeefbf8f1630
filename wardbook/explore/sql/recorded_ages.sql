SELECT patient_id, date_of_birth, recorded_age AS age FROM aged_patients
