SELECT upper(trimmed) AS payment_status, avg(amount) AS mean, median(amount) AS median
FROM clean_billing JOIN readings ON raw_value = payment_status
GROUP BY 1
