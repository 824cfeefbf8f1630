SELECT treatment_id, kind, number,
       quantile_cont(number, [0.25, 0.5, 0.75]) OVER (PARTITION BY kind) AS q,
       1.5 * (q[3] - q[1]) + 1e-6 AS reach, number BETWEEN q[1] - reach AND q[3] + reach AS inside
FROM typed_treatments
WHERE number IS NOT NULL
