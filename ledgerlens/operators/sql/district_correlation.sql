-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account silver_district
WITH m AS (SELECT district_id, AVG(CAST(current_balance AS DOUBLE)) AS mb FROM dim_account
           WHERE current_balance IS NOT NULL GROUP BY 1),
j AS (SELECT * FROM m JOIN silver_district USING (district_id)),
p AS (SELECT 'unemployment_96' AS indicator, mb, CAST(unemployment_96 AS DOUBLE) AS v FROM j
      UNION ALL SELECT 'entrepreneurs_per_1000', mb, CAST(entrepreneurs_per_1000 AS DOUBLE) FROM j
      UNION ALL SELECT 'population', mb, CAST(population AS DOUBLE) FROM j
      UNION ALL SELECT 'avg_salary', mb, CAST(avg_salary AS DOUBLE) FROM j),
c AS (SELECT indicator, COUNT(*) FILTER (WHERE mb IS NOT NULL AND v IS NOT NULL) AS n,
             CASE WHEN COUNT(*) FILTER (WHERE mb IS NOT NULL AND v IS NOT NULL) >= 2
                   AND var_pop(v) FILTER (WHERE mb IS NOT NULL) > 0 AND var_pop(mb) FILTER (WHERE v IS NOT NULL) > 0
                  THEN corr(mb, v) END AS r
      FROM p GROUP BY 1)
SELECT indicator, n AS n_districts, r,
       CASE WHEN r IS NOT NULL AND n >= 3 AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t_stat
FROM c
