-- Every spelling that some query interprets, and what it is as a label, date, number and time.
WITH spelled AS (
    SELECT unnest([appointment_date, appointment_time, status]) AS raw_value FROM appointments
    UNION SELECT unnest([bill_date, amount, payment_method, payment_status]) FROM billing
    UNION SELECT unnest([bill_date, amount, payment_method, payment_status]) FROM billing_updates
    UNION SELECT unnest([specialization, phone_number, years_experience, hospital_branch])
          FROM doctors
    UNION SELECT unnest([first_name, last_name, gender, date_of_birth, contact_number,
                         registration_date, insurance_number, email]) FROM patients
    UNION SELECT unnest([treatment_type, cost, treatment_date]) FROM treatments
    UNION SELECT 'Unknown'
)
SELECT raw_value,
       regexp_replace(raw_value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed,
       coalesce(array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trimmed, '\pL+|\PL')], ''
       ), '') AS title,
       CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d?-\d\d?') AND raw_value >= '0001'
            THEN try_cast(raw_value AS DATE) END AS day,
       CASE WHEN regexp_full_match(raw_value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
             AND isfinite(try_cast(trimmed AS DOUBLE))
            THEN try_cast(trimmed AS DOUBLE) END AS number,
       strftime(CASE
           WHEN regexp_full_match(trimmed, '\d\d?:\d\d(:\d\d(\.\d{1,6})?)?')
           THEN try_strptime(split_part(trimmed, '.', 1), ['%H:%M', '%H:%M:%S'])
           WHEN regexp_full_match(trimmed, '\d\d?:\d\d(:\d\d)? [AaPp][Mm]')
           THEN try_strptime(upper(trimmed), ['%I:%M %p', '%I:%M:%S %p'])
           WHEN regexp_full_match(trimmed, '\d{4}-\d\d?-\d\d? \d\d?:\d\d(:\d\d)?')
            AND trimmed >= '0001'
           THEN try_strptime(trimmed, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
       END, '%H:%M:%S') AS clock
FROM spelled
WHERE raw_value NOT IN (SELECT token FROM missing_tokens)
