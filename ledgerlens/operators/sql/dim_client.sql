-- needs: silver_client silver_disp
SELECT client_id, gender, birth_date, CAST(1998 - year(birth_date) AS INTEGER) AS age_1998,
       CASE WHEN 1998 - year(birth_date) < 30 THEN '1. Dưới 30' WHEN 1998 - year(birth_date) < 45 THEN '2. 30–44'
            WHEN 1998 - year(birth_date) < 60 THEN '3. 45–59' ELSE '4. 60 trở lên' END AS age_band,
       CASE WHEN 1998 - year(birth_date) < 30 THEN 'UNDER_30' WHEN 1998 - year(birth_date) < 45 THEN '30_44'
            WHEN 1998 - year(birth_date) < 60 THEN '45_59' ELSE '60_PLUS' END AS age_band_code
FROM silver_client WHERE client_id IN (SELECT client_id FROM silver_disp)
