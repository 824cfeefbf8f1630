SELECT replace(table_name, 'billing', 'bills') AS table_name, column_name,
       place::INTEGER AS column_position,
       CASE WHEN column_name LIKE '%date%' THEN 'date'
            WHEN column_name IN ('amount', 'phone_number', 'years_experience', 'contact_number',
                                 'cost') THEN 'double'
            ELSE 'string' END AS data_type,
       count(cells) AS row_count, row_count - count(cells[place]) AS null_count,
       if(data_type = 'string', coalesce(sum(length(cells[place])), 0), 0)::BIGINT AS total_chars
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM source_columns
)
LEFT JOIN clean_rows USING (table_name)
GROUP BY 1, 2, 3
