SELECT strftime(d.day, '%Y-%m') AS month,
       count(*) FILTER (is_initial) AS initial_bills,
       coalesce(sum(n.number) FILTER (is_initial), 0) AS initial_billed,
       count(*) FILTER (NOT is_initial) AS num_bills,
       coalesce(sum(n.number) FILTER (NOT is_initial), 0) AS billed
FROM (
    SELECT true AS is_initial, bill_date, amount FROM text_billing
    UNION ALL SELECT false, bill_date, amount FROM billing_upsert
)
JOIN readings d ON d.raw_value = bill_date AND d.day IS NOT NULL
LEFT JOIN readings n ON n.raw_value = amount
GROUP BY month
