SELECT table_name, coalesce(raw.n, 0) AS rows_in, coalesce(sparse, 0) AS sparse_dropped,
       rows_in - sparse_dropped - coalesce(clean.n, 0) AS incomplete_dropped,
       coalesce(clean.n, 0) AS rows_out,
       coalesce(raw.gaps, 0)::BIGINT AS nulls_before,
       coalesce(clean.gaps, 0)::BIGINT AS nulls_after,
       nulls_after = 0 AS is_clean
FROM source_columns
LEFT JOIN (
    SELECT table_name, count(*) AS n, count(*) FILTER (null_weight > 0.7) AS sparse,
           sum(null_count) AS gaps
    FROM raw_rows GROUP BY table_name
) raw USING (table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS n, sum(width - list_count(cells)) AS gaps
    FROM clean_rows GROUP BY table_name
) clean USING (table_name)
