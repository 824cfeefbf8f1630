SELECT table_name, row_id, null_count, null_weight FROM raw_rows WHERE null_weight <= 0.7
