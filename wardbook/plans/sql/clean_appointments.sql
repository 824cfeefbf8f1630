SELECT appointment_id, patient_id, coalesce(doctor_id, 'Unknown') AS doctor_id,
       day AS appointment_date, clock AS appointment_time,
       coalesce(reason_for_visit, 'Not Specified') AS reason_for_visit,
       coalesce(status, 'Unknown') AS status
FROM typed_appointments
WHERE missing < 5 AND appointment_id IS NOT NULL AND patient_id IS NOT NULL
  AND day IS NOT NULL AND clock IS NOT NULL
