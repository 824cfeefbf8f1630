SELECT table_name, row_id, num_rows, len(versions) AS num_versions,
       coalesce(array_to_string([
           names[i] FOR i IN generate_series(1, len(names))
           IF list_bool_or([cells[i] IS DISTINCT FROM versions[1][i] FOR cells IN versions])
       ], ','), '') AS differing_columns
FROM (
    SELECT table_name, names, row_id, count(*) AS num_rows, list(DISTINCT cells) AS versions
    FROM raw_rows
    WHERE row_id IS NOT NULL
    GROUP BY ALL
)
WHERE num_rows > 1
