SELECT b.*, treatment_date, treatment_type
FROM clean_billing b LEFT JOIN clean_treatments USING (treatment_id)
