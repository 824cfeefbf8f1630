WITH formats(place, name, shape, y, m, d) AS (VALUES
    (1, 'yyyy-M-d', '\d{4}-\d\d?-\d\d?', 1, 2, 3),
    (2, 'yyyy-M-d H:mm:ss', '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d', 1, 2, 3),
    (3, 'yyyy/M/d', '\d{4}/\d\d?/\d\d?', 1, 2, 3),
    (4, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}', 3, 1, 2),
    (5, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}', 3, 2, 1),
    (6, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}', 3, 2, 1),
    (7, 'd MMM yyyy', '\d\d? [A-Za-z]{3} \d{4}', 3, 2, 1)
), attempts AS (
    SELECT raw_value, place, name, regexp_extract_all(trimmed, '\w+') AS fields,
           try_strptime(concat_ws('-', fields[y], fields[m], fields[d]), ['%Y-%m-%d', '%Y-%b-%d'])
               AS found
    FROM readings JOIN formats ON regexp_full_match(trimmed, shape)
    WHERE raw_value IN (SELECT raw_value FROM coerce_date WHERE parsed IS NULL)
)
SELECT column_name, raw_value, arg_min(name, place) AS matched_format,
       arg_min(found, place)::DATE AS recovered, n
FROM coerce_date
LEFT JOIN (SELECT * FROM attempts WHERE year(found) > 0) USING (raw_value)
WHERE parsed IS NULL
GROUP BY ALL
