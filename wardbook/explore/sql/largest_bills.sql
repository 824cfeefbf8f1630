SELECT (row_number() OVER (
           ORDER BY amount DESC, bill_id, patient_id, treatment_id, bill_date, payment_method,
                    payment_status
       ))::INTEGER AS amount_rank, *
FROM clean_billing
QUALIFY amount_rank <= 10
