SELECT doctor_id, count(DISTINCT patient_id) AS num_patients FROM clean_appointments GROUP BY ALL
