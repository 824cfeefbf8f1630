WITH slots AS (
    SELECT dayname(appointment_date) AS day_of_week, appointment_time[:2]::INTEGER AS hour,
           appointment_id
    FROM clean_appointments
)
SELECT day_of_week, hour,
       if(day_of_week IN (SELECT day_of_week FROM slots), count(appointment_id), NULL)
           AS num_appointments
FROM (SELECT dayname(DATE '2024-01-01' + day::INTEGER) AS day_of_week FROM range(7) AS week(day))
CROSS JOIN (SELECT DISTINCT hour FROM slots)
LEFT JOIN slots USING (day_of_week, hour)
GROUP BY day_of_week, hour
