WITH visits AS (
    SELECT DISTINCT patient_id, appointment_date AS day, month
    FROM labelled_appointments WHERE state = 'completed'
), followed AS (
    SELECT month, (SELECT min(later.day - visit.day) FROM visits later
                   WHERE later.patient_id = visit.patient_id
                     AND later.day - visit.day BETWEEN 1 AND 30) AS gap
    FROM visits visit
)
SELECT month, count(*) AS num_visits, count(gap) AS num_returns,
       num_returns / num_visits AS return_rate, median(gap) AS median_days
FROM followed
GROUP BY month
