SELECT t.*, upper(g.trimmed) AS code, b.day AS born, p.number AS phone, r.day AS registered
FROM (SELECT *, 11 - list_count([*COLUMNS(*)]) AS missing FROM text_patients) t
LEFT JOIN readings g ON g.raw_value = gender
LEFT JOIN readings b ON b.raw_value = date_of_birth
LEFT JOIN readings p ON p.raw_value = contact_number
LEFT JOIN readings r ON r.raw_value = registration_date
