SELECT b.*, lower(s.trimmed) AS state, upper(m.trimmed) AS method
FROM bill_facts b
JOIN readings s ON s.raw_value = payment_status
JOIN readings m ON m.raw_value = payment_method
