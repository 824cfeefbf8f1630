SELECT treatment_id, coalesce(t.n, 0) AS num_treatments, coalesce(b.n, 0) AS num_bills,
       t.total AS cost, b.total AS billed,
       CASE WHEN b.n IS NULL THEN 'unbilled'
            WHEN t.n IS NULL THEN 'no_treatment'
            WHEN t.priced < t.n OR b.priced < b.n THEN 'unpriced'
            WHEN abs(b.total - t.total) < 0.005 THEN 'matched'
            WHEN b.total > t.total THEN 'overbilled'
            ELSE 'underbilled' END AS outcome
FROM (
    SELECT treatment_id, count(*) AS n, count(number) AS priced, sum(number) AS total
    FROM (SELECT DISTINCT * FROM typed_treatments) GROUP BY treatment_id
) t
FULL JOIN (
    SELECT treatment_id, count(*) AS n, count(number) AS priced, sum(number) AS total
    FROM (SELECT DISTINCT * FROM typed_billing) GROUP BY treatment_id
) b USING (treatment_id)
WHERE treatment_id IS NOT NULL
