SELECT doctor_id, specialization, title AS hospital_branch
FROM clean_doctors LEFT JOIN readings ON raw_value = hospital_branch
