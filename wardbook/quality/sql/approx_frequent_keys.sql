SELECT table_name, column_name, raw_value AS id_value, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_rows
FROM raw_cells
WHERE table_name IN ('appointments', 'billing') AND column_name IN ('doctor_id', 'patient_id')
  AND raw_value IS NOT NULL
GROUP BY table_name, column_name, raw_value
QUALIFY approx_rows * 100 >= total_rows
