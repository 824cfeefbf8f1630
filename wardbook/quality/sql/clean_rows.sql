-- The rows of all five clean tables, each as a list of cells in text form.
SELECT *
FROM (
    SELECT 'appointments' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::TEXT FROM clean_appointments)
    UNION ALL SELECT 'billing', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::TEXT FROM clean_billing)
    UNION ALL SELECT 'doctors', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::TEXT FROM clean_doctors)
    UNION ALL SELECT 'patients', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::TEXT FROM clean_patients)
    UNION ALL SELECT 'treatments', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM clean_treatments)
)
JOIN source_columns USING (table_name)
