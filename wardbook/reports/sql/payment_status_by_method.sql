SELECT payment_method, payment_status, count(bill_id) AS num_bills
FROM (SELECT DISTINCT payment_method FROM clean_billing)
CROSS JOIN (SELECT DISTINCT payment_status FROM clean_billing)
LEFT JOIN clean_billing USING (payment_method, payment_status)
GROUP BY ALL
