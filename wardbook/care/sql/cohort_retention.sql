WITH cohorts AS (
    SELECT patient_id, min(registered) AS joined, strftime(joined, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM typed_patients
    WHERE patient_id IS NOT NULL AND registered IS NOT NULL
    GROUP BY patient_id
)
SELECT cohort_month, date_diff('month', joined, appointment_date)::INTEGER AS months_since,
       count(DISTINCT patient_id) AS active_patients, cohort_size,
       active_patients / cohort_size AS retention
FROM cohorts JOIN labelled_appointments USING (patient_id)
WHERE state = 'completed' AND months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
