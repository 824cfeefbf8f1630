SELECT doctor_id, appointment_date, appointment_time, count(DISTINCT patient_id) AS num_patients,
       count(DISTINCT appointment_id) AS num_appointments,
       min(appointment_id) AS first_appointment_id
FROM labelled_appointments
WHERE doctor_id != 'Unknown' AND state != 'cancelled'
GROUP BY ALL
HAVING num_patients > 1
