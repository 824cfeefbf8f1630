SELECT upper(m.trimmed) AS payment_method, upper(s.trimmed) AS payment_status,
       count(*) AS num_bills, coalesce(sum(n.number), 0) AS billed
FROM winning_updates
JOIN readings m ON m.raw_value = payment_method
JOIN readings s ON s.raw_value = payment_status
LEFT JOIN readings n ON n.raw_value = amount
WHERE NOT is_deleted
GROUP BY 1, 2
