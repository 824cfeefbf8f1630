SELECT 'patients' AS table_name, patient_id AS row_id, 'age' AS measure,
       recorded_age AS measured_value
FROM aged_patients WHERE recorded_age NOT BETWEEN 0 AND 120
UNION ALL SELECT 'doctors', doctor_id, 'years_experience', years_experience
FROM clean_doctors WHERE years_experience < 0
UNION ALL SELECT 'billing', bill_id, 'amount', amount FROM clean_billing WHERE amount < 0
UNION ALL SELECT 'treatments', treatment_id, 'cost', cost FROM clean_treatments WHERE cost < 0
