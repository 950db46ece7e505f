SELECT client_id, district_id,
       CASE WHEN (birth_number // 100) % 100 > 12 THEN 'Female' ELSE 'Male' END AS gender,
       make_date(CAST(1900 + birth_number // 10000 AS BIGINT),
                 CAST(CASE WHEN (birth_number // 100) % 100 > 12 THEN (birth_number // 100) % 100 - 50
                           ELSE (birth_number // 100) % 100 END AS BIGINT),
                 CAST(birth_number % 100 AS BIGINT)) AS birth_date
FROM client
