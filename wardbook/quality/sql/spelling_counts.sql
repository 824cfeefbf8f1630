SELECT column_name, n, readings.*
FROM (SELECT column_name, raw_value, count(*) AS n FROM raw_cells GROUP BY ALL)
JOIN readings USING (raw_value)
