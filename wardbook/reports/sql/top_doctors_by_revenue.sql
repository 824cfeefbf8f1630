SELECT (row_number() OVER (
           ORDER BY round(sum(amount), 3) DESC, doctor_first_name, doctor_last_name
       ))::INTEGER AS revenue_rank,
       doctor_first_name || ' ' || doctor_last_name AS doctor_name, sum(amount) AS revenue
FROM analysis_table
WHERE doctor_first_name IS NOT NULL AND doctor_last_name IS NOT NULL
GROUP BY doctor_first_name, doctor_last_name
QUALIFY revenue_rank <= 10
