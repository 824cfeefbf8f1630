SELECT table_name, row_id, column_name, raw_value, filled_value
FROM raw_cells
JOIN (VALUES
    ('appointments', 'doctor_id', 'Unknown'),
    ('appointments', 'reason_for_visit', 'Not Specified'),
    ('appointments', 'status', 'Unknown'),
    ('doctors', 'email', 'Not Provided'),
    ('patients', 'gender', 'Unknown'),
    ('patients', 'address', 'Not Provided'),
    ('patients', 'insurance_provider', 'Unknown'),
    ('patients', 'insurance_number', 'Unknown'),
    ('patients', 'email', 'Not Provided'),
    ('treatments', 'treatment_type', 'Unknown'),
    ('treatments', 'description', 'Not Provided')
) AS fills(table_name, column_name, filled_value) USING (table_name, column_name)
WHERE null_weight <= 0.7 AND raw_value IS NULL
