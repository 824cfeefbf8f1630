SELECT table_name, row_id, column_name, raw_value, fill_date AS filled_value
FROM fillable_cells JOIN imputation_values USING (table_name, column_name, method)
WHERE method = 'mode' AND as_date IS NULL
