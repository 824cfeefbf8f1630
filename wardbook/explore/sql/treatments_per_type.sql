SELECT upper(trimmed) AS treatment_type, count(*) AS num_treatments
FROM clean_treatments JOIN readings ON raw_value = treatment_type
GROUP BY 1
