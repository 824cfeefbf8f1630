SELECT specialization, count(DISTINCT appointment_id) AS num_appointments,
       (row_number() OVER (ORDER BY num_appointments DESC, specialization))::INTEGER AS count_rank
FROM analysis_table
WHERE specialization IS NOT NULL
GROUP BY specialization
