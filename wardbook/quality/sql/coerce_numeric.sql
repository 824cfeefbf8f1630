SELECT column_name, raw_value, number AS parsed, n
FROM spelling_counts
WHERE column_name IN ('amount', 'phone_number', 'years_experience', 'contact_number', 'cost')
