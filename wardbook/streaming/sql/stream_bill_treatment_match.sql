SELECT treatment_id, bill_id, t.day AS treatment_date, b.day AS bill_date,
       (b.day - t.day)::INTEGER AS delay_days, t.number AS cost, b.number AS amount
FROM typed_billing b JOIN typed_treatments t USING (treatment_id)
WHERE delay_days BETWEEN 0 AND 30
