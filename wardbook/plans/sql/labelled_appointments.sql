SELECT a.*, strftime(appointment_date, '%Y-%m') AS month, lower(trimmed) AS state,
       coalesce(specialization, 'Unknown') AS specialization
FROM clean_appointments a
JOIN readings ON raw_value = status
LEFT JOIN doctor_facts USING (doctor_id)
