SELECT t.*, coalesce(upper(k.trimmed), 'UNKNOWN') AS kind, n.number, d.day
FROM (SELECT *, 6 - list_count([*COLUMNS(*)]) AS missing FROM text_treatments) t
LEFT JOIN readings k ON k.raw_value = treatment_type
LEFT JOIN readings n ON n.raw_value = cost
LEFT JOIN readings d ON d.raw_value = treatment_date
