SELECT *
FROM (
    SELECT bill_id, patient_id, treatment_id, day AS bill_date,
           coalesce(number, median(number) OVER ()) AS amount, payment_method, payment_status
    FROM typed_billing
    WHERE missing < 5
)
WHERE COLUMNS(*) IS NOT NULL
