SELECT table_name, column_name, method, median(as_number) AS fill_number,
       first(as_date ORDER BY frequency DESC, as_date) AS fill_date,
       count(as_number) + count(as_date) AS valid_count, count(frequency) - valid_count AS gap_count
FROM (VALUES
    ('billing', 'amount', 'median'),
    ('doctors', 'phone_number', 'median'),
    ('doctors', 'years_experience', 'median'),
    ('patients', 'date_of_birth', 'mode'),
    ('patients', 'contact_number', 'median'),
    ('patients', 'registration_date', 'mode'),
    ('treatments', 'cost', 'median'),
    ('treatments', 'treatment_date', 'mode')
) AS fills(table_name, column_name, method)
LEFT JOIN (
    SELECT *, count(as_date) OVER (PARTITION BY column_name, as_date) AS frequency
    FROM fillable_cells
) USING (table_name, column_name, method)
GROUP BY table_name, column_name, method
