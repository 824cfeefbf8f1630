WITH ids AS (
    SELECT table_name, column_name, raw_value, count(*) AS n,
           upper(regexp_replace(raw_value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
               AS form
    FROM raw_cells
    WHERE ends_with(column_name, '_id')
    GROUP BY ALL
)
SELECT used.table_name, used.column_name, used.raw_value AS orphan_id,
       min(known.raw_value) AS repaired_id, used.n AS num_rows
FROM ids used
JOIN foreign_keys USING (table_name, column_name)
JOIN ids known
  ON known.table_name = target AND known.column_name = used.column_name AND known.form = used.form
GROUP BY ALL
HAVING count(*) = 1 AND repaired_id != orphan_id
