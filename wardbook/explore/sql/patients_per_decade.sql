SELECT floor(age / 10)::BIGINT * 10 AS decade, count(*) AS num_patients
FROM aged_patients GROUP BY ALL
