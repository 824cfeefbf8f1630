SELECT payment_method, sum(amount) AS billed FROM clean_billing GROUP BY ALL
