SELECT strftime(registration_date, '%Y-%m') AS month, count(*) AS new_patients
FROM clean_patients
WHERE registration_date IS NOT NULL
GROUP BY month
