SELECT MIN(d) AS first_date, MAX(d) AS last_date, CAST(year(MAX(d)) - year(MIN(d)) + 1 AS INTEGER) AS n_years
FROM (SELECT make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS d FROM trans)
