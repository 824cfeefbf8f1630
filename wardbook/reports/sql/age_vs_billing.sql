WITH points AS (
    SELECT specialization, age, amount FROM analysis_table
    WHERE specialization IS NOT NULL AND age IS NOT NULL
)
SELECT * FROM points
WHERE specialization IN (
    SELECT specialization FROM points GROUP BY 1 ORDER BY round(sum(amount), 3) DESC, 1 LIMIT 6
)
