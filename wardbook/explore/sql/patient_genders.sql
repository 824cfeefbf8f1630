SELECT patient_id, gender, CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS caption
FROM clean_patients
