SELECT treatment_type, treatment_id, cost
FROM clean_treatments JOIN costliest_treatment_types USING (treatment_type)
