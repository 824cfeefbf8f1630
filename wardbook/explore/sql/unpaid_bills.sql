SELECT clean_billing.* FROM clean_billing JOIN readings ON raw_value = payment_status
WHERE lower(trimmed) IN ('pending', 'failed')
