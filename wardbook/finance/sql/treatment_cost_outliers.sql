SELECT treatment_id, treatment_type, number AS cost, if(number < whisker_lo, 'low', 'high') AS side,
       median AS type_median
FROM fenced_costs JOIN treatment_cost_stats ON treatment_type = kind
WHERE number NOT BETWEEN whisker_lo AND whisker_hi
