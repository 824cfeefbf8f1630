SELECT table_name, row_id, column_name, raw_value, fill_number AS filled_value
FROM fillable_cells JOIN imputation_values USING (table_name, column_name, method)
WHERE method = 'median' AND as_number IS NULL
