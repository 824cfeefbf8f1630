WITH known AS (SELECT DISTINCT table_name AS holder, row_id AS id FROM raw_rows)
SELECT table_name, column_name, count(null_weight) AS num_rows,
       num_rows - count(raw_value) AS missing_rows, count(id) AS matched_rows,
       count(raw_value) - count(id) AS orphan_rows,
       count(DISTINCT raw_value) FILTER (id IS NULL) AS orphan_ids
FROM foreign_keys
LEFT JOIN raw_cells USING (table_name, column_name)
LEFT JOIN known ON holder = target AND id = raw_value
GROUP BY table_name, column_name
