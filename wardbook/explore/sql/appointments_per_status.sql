SELECT status, count(*) AS num_appointments FROM clean_appointments GROUP BY ALL
