SELECT 'appointments' AS table_name, appointment_id AS row_id FROM clean_appointments
UNION ALL SELECT 'billing', bill_id FROM clean_billing
