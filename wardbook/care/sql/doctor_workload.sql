SELECT doctor_id, month, count(DISTINCT appointment_id) AS num_appointments,
       count(DISTINCT patient_id) AS num_patients,
       count(DISTINCT appointment_date)::INTEGER AS active_days,
       first(appointment_date ORDER BY booked DESC, appointment_date) AS busiest_day,
       max(booked) AS busiest_day_appointments
FROM (
    SELECT *,
           count(DISTINCT appointment_id) OVER (PARTITION BY doctor_id, appointment_date) AS booked
    FROM labelled_appointments WHERE state != 'cancelled'
)
GROUP BY doctor_id, month
