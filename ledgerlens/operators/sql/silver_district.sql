SELECT A1 AS district_id, A2 AS district_name, A3 AS region, A4 AS population, A9 AS n_cities,
       A10 AS urban_ratio_pct, A11 AS avg_salary, TRY_CAST(A12 AS DOUBLE) AS unemployment_95,
       A13 AS unemployment_96, A14 AS entrepreneurs_per_1000,
       CASE WHEN TRY_CAST(A15 AS DECIMAL(38,10)) = TRY_CAST(A15 AS INTEGER) THEN TRY_CAST(A15 AS INTEGER) END AS crimes_95,
       A16 AS crimes_96
FROM district
