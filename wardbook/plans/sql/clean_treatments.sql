WITH kept AS (SELECT * FROM typed_treatments WHERE missing < 5)
SELECT treatment_id, appointment_id, coalesce(treatment_type, 'Unknown') AS treatment_type,
       coalesce(description, 'Not Provided') AS description,
       coalesce(number, median(number) OVER ()) AS cost,
       coalesce(day, (
           SELECT day FROM kept GROUP BY 1 ORDER BY count(day) DESC, 1 LIMIT 1
       )) AS treatment_date
FROM kept
