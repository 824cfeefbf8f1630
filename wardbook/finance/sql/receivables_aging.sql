SELECT coalesce(insurance_provider, 'Unknown') AS insurance_provider,
       CASE WHEN waited <= 30 THEN '0-30' WHEN waited <= 60 THEN '31-60'
            WHEN waited <= 90 THEN '61-90' ELSE '91+' END AS days_open,
       count(*) AS num_bills, sum(amount) AS outstanding, min(bill_date) AS oldest_bill
FROM (SELECT *, DATE '2026-01-01' - bill_date AS waited FROM labelled_bills)
WHERE state IN ('pending', 'failed') AND waited >= 0
GROUP BY 1, 2
