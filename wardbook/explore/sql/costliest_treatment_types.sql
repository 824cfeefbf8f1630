SELECT treatment_type, sum(cost) AS total FROM clean_treatments
GROUP BY treatment_type ORDER BY round(total, 3) DESC, treatment_type LIMIT 6
