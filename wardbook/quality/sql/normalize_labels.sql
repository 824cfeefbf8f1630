SELECT column_name, raw_value,
       if(column_name IN ('gender', 'treatment_type'), upper(trimmed), title) AS label, n,
       count(*) OVER (PARTITION BY column_name, label) AS num_spellings
FROM spelling_counts
WHERE column_name IN ('status', 'payment_method', 'payment_status', 'specialization',
                      'hospital_branch', 'gender', 'treatment_type')
