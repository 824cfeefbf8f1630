SELECT day::INTEGER AS day_number, dayname(DATE '2023-12-31' + day_number) AS day_of_week,
       nullif(count(appointment_id), 0) AS num_appointments
FROM range(1, 8) AS week(day) LEFT JOIN clean_appointments ON isodow(appointment_date) = day
GROUP BY day
