-- The rows of all five extracts, each as a list of cells with the missing ones as null.
SELECT *, cells[1] AS row_id, (width - list_count(cells))::INTEGER AS null_count,
       null_count / width AS null_weight
FROM (
    SELECT 'appointments' AS table_name, [*COLUMNS(*)] AS cells FROM text_appointments
    UNION ALL SELECT 'billing', [*COLUMNS(*)] FROM text_billing
    UNION ALL SELECT 'doctors', [*COLUMNS(*)] FROM text_doctors
    UNION ALL SELECT 'patients', [*COLUMNS(*)] FROM text_patients
    UNION ALL SELECT 'treatments', [*COLUMNS(*)] FROM text_treatments
)
JOIN source_columns USING (table_name)
