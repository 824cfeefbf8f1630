SELECT *, strftime(bill_date, '%Y-%m') AS month,
       (DATE '2026-01-01' - bill_date)::INTEGER AS days_old
FROM clean_billing
