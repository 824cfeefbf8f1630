WITH spaced AS (
    SELECT patient_id, appointment_date AS day,
           day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap
    FROM labelled_appointments WHERE state = 'completed'
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY day) AS episode
    FROM spaced
)
SELECT patient_id, min(day) AS first_date, max(day) AS last_date, count(*) AS num_appointments
FROM numbered
GROUP BY patient_id, episode
