SELECT *, round((DATE '2026-01-01' - date_of_birth) / 365.25::DOUBLE, 1) + 0 AS recorded_age,
       CASE WHEN recorded_age BETWEEN 0 AND 120 THEN recorded_age END AS age
FROM clean_patients
