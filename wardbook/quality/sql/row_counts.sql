SELECT table_name, rows_in AS rows_extracted, rows_out AS rows_to_load FROM cleaning_totals
