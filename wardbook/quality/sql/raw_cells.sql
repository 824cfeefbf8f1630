SELECT table_name, row_id, null_weight, unnest(names) AS column_name, unnest(cells) AS raw_value
FROM raw_rows
