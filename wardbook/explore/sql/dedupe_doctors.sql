SELECT * EXCLUDE (cells), count(*) OVER (PARTITION BY doctor_id) AS num_rows
FROM (SELECT *, [*COLUMNS(*)] AS cells FROM text_doctors)
WHERE doctor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY list_count(cells) DESC, cells) = 1
