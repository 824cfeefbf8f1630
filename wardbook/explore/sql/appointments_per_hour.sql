SELECT appointment_time[:2]::INTEGER AS hour, count(*) AS num_appointments
FROM clean_appointments GROUP BY ALL
