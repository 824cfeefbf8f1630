WITH fenced AS (
    SELECT method, amount, quantile_cont(amount, [0.25, 0.5, 0.75]) OVER (PARTITION BY method) AS q,
           1.5 * (q[3] - q[1]) + 1e-6 AS reach,
           amount BETWEEN q[1] - reach AND q[3] + reach AS inside
    FROM labelled_bills
)
SELECT method AS payment_method, count(*) AS n, avg(amount) AS mean,
       q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(min(amount) FILTER (inside), q1) AS whisker_lo,
       greatest(max(amount) FILTER (inside), q3) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY method, q
