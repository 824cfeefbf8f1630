SELECT * EXCLUDE (cells), count(*) OVER (PARTITION BY patient_id) AS num_rows
FROM (SELECT *, [*COLUMNS(*)] AS cells FROM text_patients)
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY list_count(cells) DESC, cells) = 1
