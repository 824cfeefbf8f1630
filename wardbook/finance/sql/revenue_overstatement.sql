WITH bills AS (SELECT *, count(*) AS repeats FROM clean_billing GROUP BY ALL),
joined AS (
    SELECT bill_id, patient_id, treatment_id, bill_date, amount, payment_method, payment_status,
           month, count(*) AS copies
    FROM analysis_table GROUP BY ALL
)
SELECT month, sum(repeats)::BIGINT AS num_bills, sum(repeats * amount) AS billed,
       sum(copies)::BIGINT AS joined_rows, sum(copies * amount) AS reported,
       max(copies // repeats) AS max_copies,
       if(round(billed, 3) = 0, NULL, reported / billed) AS ratio
FROM bills NATURAL JOIN joined
GROUP BY month
