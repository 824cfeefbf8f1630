SELECT stage, table_name, column_name, count(*) AS null_count
FROM (
    SELECT 'before' AS stage, table_name, column_name, raw_value AS cell FROM raw_cells
    UNION ALL SELECT 'after', table_name, unnest(names), unnest(cells) FROM clean_rows
)
WHERE cell IS NULL
GROUP BY ALL
