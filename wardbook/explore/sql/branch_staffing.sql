WITH staff AS (SELECT * FROM doctor_branches WHERE hospital_branch || specialization IS NOT NULL)
SELECT hospital_branch, specialization, count(staff.specialization) AS num_doctors
FROM (SELECT DISTINCT hospital_branch FROM staff)
CROSS JOIN (SELECT DISTINCT specialization FROM staff)
LEFT JOIN staff USING (hospital_branch, specialization)
GROUP BY 1, 2
