-- The cells of kept rows in the columns that are filled with a statistic.
SELECT table_name, row_id, column_name, raw_value,
       if(column_name LIKE '%date%', 'mode', 'median') AS method,
       if(method = 'median', number, NULL) AS as_number, if(method = 'mode', day, NULL) AS as_date
FROM raw_cells LEFT JOIN readings USING (raw_value)
WHERE null_weight <= 0.7
  AND column_name IN ('amount', 'phone_number', 'years_experience', 'contact_number', 'cost',
                      'date_of_birth', 'registration_date', 'treatment_date')
