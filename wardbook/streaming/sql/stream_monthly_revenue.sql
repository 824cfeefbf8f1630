SELECT strftime(b.day, '%Y-%m') AS month, count(*) AS num_bills,
       count(*) - count(b.number) AS unpriced_bills, coalesce(sum(b.number), 0) AS billed,
       coalesce(sum(b.number) FILTER (lower(trimmed) = 'paid'), 0) AS collected
FROM typed_billing b JOIN readings ON raw_value = payment_status
WHERE is_complete
GROUP BY month
