SELECT table_name, names, len(names) AS width
FROM (VALUES
    ('appointments', ['appointment_id', 'patient_id', 'doctor_id', 'appointment_date',
                      'appointment_time', 'reason_for_visit', 'status']),
    ('billing', ['bill_id', 'patient_id', 'treatment_id', 'bill_date', 'amount', 'payment_method',
                 'payment_status']),
    ('doctors', ['doctor_id', 'first_name', 'last_name', 'specialization', 'phone_number',
                 'years_experience', 'hospital_branch', 'email']),
    ('patients', ['patient_id', 'first_name', 'last_name', 'gender', 'date_of_birth',
                  'contact_number', 'address', 'registration_date', 'insurance_provider',
                  'insurance_number', 'email']),
    ('treatments', ['treatment_id', 'appointment_id', 'treatment_type', 'description', 'cost',
                    'treatment_date'])
) AS sources(table_name, names)
