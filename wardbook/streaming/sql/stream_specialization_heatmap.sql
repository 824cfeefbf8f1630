SELECT specialization, dayname(appointment_date) AS day_of_week,
       appointment_time[:2]::INTEGER AS hour, count(*) AS num_appointments
FROM labelled_appointments
GROUP BY ALL
