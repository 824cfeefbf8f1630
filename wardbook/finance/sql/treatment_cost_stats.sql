SELECT kind AS treatment_type, count(*) AS n, avg(number) AS mean,
       q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(min(number) FILTER (inside), q1) AS whisker_lo,
       greatest(max(number) FILTER (inside), q3) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced_costs
GROUP BY kind, q
