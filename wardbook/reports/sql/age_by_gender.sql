WITH people AS (
    SELECT if(gender = 'M', 'Male', 'Female') AS caption, age
    FROM analysis_table
    WHERE gender IN ('M', 'F') AND age IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY age, gender) = 1
), fenced AS (
    SELECT *, quantile_cont(age, [0.25, 0.5, 0.75]) OVER (PARTITION BY caption) AS q,
           1.5 * (q[3] - q[1]) + 1e-6 AS reach, age BETWEEN q[1] - reach AND q[3] + reach AS inside
    FROM people
)
SELECT caption AS gender, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(min(age) FILTER (inside), q1) AS whisker_lo,
       greatest(max(age) FILTER (inside), q3) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY caption, q
