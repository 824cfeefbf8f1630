SELECT ['total', 'branch', 'specialization', 'month'][depth + 1] AS grain,
       if(depth > 0, coalesce(hospital_branch, 'Unknown'), 'All') AS hospital_branch,
       if(depth > 1, coalesce(specialization, 'Unknown'), 'All') AS specialization,
       if(depth > 2, month, 'All') AS month,
       count(*) AS num_bills, count(DISTINCT patient_id) AS num_patients,
       sum(amount) AS billed, sum(if(state = 'paid', amount, 0)) AS collected
FROM labelled_bills, range(4) AS grains(depth)
GROUP BY 1, 2, 3, 4
