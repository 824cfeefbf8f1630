SELECT t.*, d.day, c.clock
FROM (SELECT *, 7 - list_count([*COLUMNS(*)]) AS missing FROM text_appointments) t
LEFT JOIN readings d ON d.raw_value = appointment_date
LEFT JOIN readings c ON c.raw_value = appointment_time
