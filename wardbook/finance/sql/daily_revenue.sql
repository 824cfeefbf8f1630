SELECT bill_date, count(amount) AS num_bills, coalesce(sum(amount), 0) AS billed,
       sum(billed) OVER (ORDER BY bill_date ROWS 6 PRECEDING) AS billed_7d,
       sum(billed) OVER (PARTITION BY date_trunc('month', bill_date) ORDER BY bill_date)
           AS month_to_date
FROM (
    SELECT unnest(generate_series(min(bill_date), max(bill_date), INTERVAL 1 DAY))::DATE
               AS bill_date
    FROM clean_billing
)
LEFT JOIN clean_billing USING (bill_date)
GROUP BY bill_date
