WITH kept AS (SELECT * FROM typed_patients WHERE missing < 8)
SELECT patient_id, first_name, last_name, coalesce(code, 'Unknown') AS gender,
       coalesce(born, (
           SELECT born FROM kept GROUP BY 1 ORDER BY count(born) DESC, 1 LIMIT 1
       )) AS date_of_birth,
       coalesce(phone, median(phone) OVER ()) AS contact_number,
       coalesce(address, 'Not Provided') AS address,
       coalesce(registered, (
           SELECT registered FROM kept GROUP BY 1 ORDER BY count(registered) DESC, 1 LIMIT 1
       )) AS registration_date,
       coalesce(insurance_provider, 'Unknown') AS insurance_provider,
       coalesce(insurance_number, 'Unknown') AS insurance_number,
       coalesce(email, 'Not Provided') AS email
FROM kept
