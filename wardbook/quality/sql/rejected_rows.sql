WITH faults AS (
    SELECT 'appointments' AS table_name, appointment_id AS row_id,
           concat_ws(',', if(appointment_id IS NULL, 'appointment_id', NULL),
                     if(patient_id IS NULL, 'patient_id', NULL),
                     if(appointment_date IS NULL, 'appointment_date', NULL),
                     if(appointment_time IS NULL, 'appointment_time', NULL)) AS missing_columns,
           concat_ws(',',
                     if(appointment_date IS NOT NULL AND day IS NULL, 'appointment_date', NULL),
                     if(appointment_time IS NOT NULL AND clock IS NULL, 'appointment_time', NULL))
               AS unparsed_columns
    FROM typed_appointments WHERE missing < 5
    UNION ALL
    SELECT 'billing', bill_id,
           concat_ws(',', if(bill_id IS NULL, 'bill_id', NULL),
                     if(patient_id IS NULL, 'patient_id', NULL),
                     if(treatment_id IS NULL, 'treatment_id', NULL),
                     if(bill_date IS NULL, 'bill_date', NULL),
                     if(amount IS NULL AND count(number) OVER () = 0, 'amount', NULL),
                     if(payment_method IS NULL, 'payment_method', NULL),
                     if(payment_status IS NULL, 'payment_status', NULL)),
           concat_ws(',', if(bill_date IS NOT NULL AND day IS NULL, 'bill_date', NULL),
                     if(amount IS NOT NULL AND count(number) OVER () = 0, 'amount', NULL))
    FROM typed_billing WHERE missing < 5
)
SELECT * FROM faults WHERE missing_columns || unparsed_columns != ''
