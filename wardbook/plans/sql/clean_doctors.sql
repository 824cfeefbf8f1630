SELECT doctor_id, first_name, last_name, title AS specialization,
       coalesce(phone, median(phone) OVER ()) AS phone_number,
       coalesce(experience, median(experience) OVER ()) AS years_experience,
       hospital_branch, coalesce(email, 'Not Provided') AS email
FROM typed_doctors
WHERE missing < 6
