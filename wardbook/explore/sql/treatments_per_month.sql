SELECT strftime(treatment_date, '%Y-%m') AS month, count(*) AS num_treatments
FROM clean_treatments GROUP BY ALL
