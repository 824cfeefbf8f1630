WITH earned AS (
    SELECT specialization, doctor_id, count(*) AS num_bills, sum(amount) AS revenue,
           sum(revenue) OVER (PARTITION BY specialization) AS total
    FROM bill_facts WHERE specialization IS NOT NULL GROUP BY specialization, doctor_id
)
SELECT specialization,
       (row_number() OVER (
           PARTITION BY specialization ORDER BY round(revenue, 3) DESC, doctor_id
       ))::INTEGER AS revenue_rank,
       doctor_id, num_bills, revenue,
       if(round(total, 3) = 0, NULL, revenue / total) AS revenue_share
FROM earned
QUALIFY revenue_rank <= 10
