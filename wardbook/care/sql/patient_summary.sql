WITH attendance AS (
    SELECT patient_id, count(*) AS booked, count(*) FILTER (state = 'no-show') AS missed,
           min(appointment_date) AS first_appointment, max(appointment_date) AS last_appointment,
           first(doctor_id ORDER BY seen DESC, doctor_id) FILTER (doctor_id != 'Unknown')
               AS main_doctor_id
    FROM (
        SELECT *, count(*) OVER (PARTITION BY patient_id, doctor_id) AS seen
        FROM labelled_appointments
    )
    GROUP BY patient_id
), charges AS (
    SELECT patient_id, count(*) AS n, sum(amount) AS total,
           sum(amount) FILTER (state IN ('pending', 'failed')) AS owed
    FROM labelled_bills GROUP BY patient_id
), register AS (
    SELECT DISTINCT patient_id, true AS listed FROM clean_patients WHERE patient_id IS NOT NULL
)
SELECT patient_id, coalesce(listed, false) AS is_registered,
       coalesce(booked, 0) AS num_appointments, coalesce(missed, 0) AS no_shows,
       first_appointment, last_appointment, main_doctor_id,
       coalesce(n, 0) AS num_bills, coalesce(total, 0) AS billed, coalesce(owed, 0) AS unpaid
FROM register FULL JOIN attendance USING (patient_id) FULL JOIN charges USING (patient_id)
