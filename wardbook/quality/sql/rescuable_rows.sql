WITH recovered AS (SELECT raw_value FROM date_format_recovery WHERE recovered IS NOT NULL)
SELECT 'appointments' AS table_name, appointment_id AS row_id,
       'appointment_date' AS unparsed_columns
FROM typed_appointments
WHERE appointment_date IN (SELECT raw_value FROM recovered)
  AND list_count([appointment_id, patient_id, clock]) = 3
UNION ALL
SELECT 'billing', bill_id, 'bill_date'
FROM typed_billing
WHERE bill_date IN (SELECT raw_value FROM recovered)
  AND list_count([bill_id, patient_id, treatment_id, payment_method, payment_status]) = 5
  AND EXISTS (SELECT * FROM typed_billing WHERE missing < 5 AND number IS NOT NULL)
