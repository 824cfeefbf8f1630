SELECT dayname(bill_date) AS day_of_week, sum(amount) AS billed FROM clean_billing GROUP BY ALL
