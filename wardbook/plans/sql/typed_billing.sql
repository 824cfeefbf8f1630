SELECT t.*, d.day, n.number,
       list_count([bill_id, patient_id, treatment_id, payment_method, payment_status]) = 5
           AND d.day IS NOT NULL AS is_complete
FROM (SELECT *, 7 - list_count([*COLUMNS(*)]) AS missing FROM text_billing) t
LEFT JOIN readings d ON d.raw_value = bill_date
LEFT JOIN readings n ON n.raw_value = amount
