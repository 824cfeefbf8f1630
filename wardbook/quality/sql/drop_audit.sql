SELECT table_name, 'sparse' AS step, rows_in AS rows_before, sparse_dropped AS rows_dropped,
       rows_in - sparse_dropped AS rows_after
FROM cleaning_totals
UNION ALL
SELECT table_name, 'incomplete', rows_in - sparse_dropped, incomplete_dropped, rows_out
FROM cleaning_totals
