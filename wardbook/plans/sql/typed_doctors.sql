SELECT t.*, s.title, p.number AS phone, y.number AS experience
FROM (SELECT *, 8 - list_count([*COLUMNS(*)]) AS missing FROM text_doctors) t
LEFT JOIN readings s ON s.raw_value = specialization
LEFT JOIN readings p ON p.raw_value = phone_number
LEFT JOIN readings y ON y.raw_value = years_experience
