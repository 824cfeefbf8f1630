SELECT doctor_id,
       if(count(DISTINCT specialization) = 1, max(specialization), NULL) AS specialization,
       if(count(DISTINCT trimmed) = 1, max(trimmed), NULL) AS hospital_branch
FROM clean_doctors LEFT JOIN readings ON raw_value = hospital_branch
GROUP BY doctor_id
