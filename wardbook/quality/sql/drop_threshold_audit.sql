SELECT table_name, setting::INTEGER AS threshold_percent,
       count(*) FILTER (null_count * 100 <= setting * r.width) AS rows_kept,
       count(*) FILTER (null_count * 100 > setting * r.width) AS rows_dropped
FROM source_columns LEFT JOIN raw_rows r USING (table_name), range(0, 101, 10) AS settings(setting)
GROUP BY ALL
