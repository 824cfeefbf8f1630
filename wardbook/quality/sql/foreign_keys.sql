SELECT * FROM (VALUES
    ('appointments', 'patient_id', 'patients'),
    ('appointments', 'doctor_id', 'doctors'),
    ('billing', 'patient_id', 'patients'),
    ('billing', 'treatment_id', 'treatments'),
    ('treatments', 'appointment_id', 'appointments')
) AS links(table_name, column_name, target)
