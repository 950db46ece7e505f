-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
WITH c AS (SELECT opened_year AS cohort_year, COUNT(*) AS n_accounts FROM dim_account WHERE opened_year <= 1998 GROUP BY 1),
g AS (SELECT cohort_year, n_accounts, CAST(y AS INTEGER) AS year FROM c, generate_series(cohort_year, 1998) s(y)),
a AS (SELECT DISTINCT d.opened_year AS cohort_year, CAST(year(f.month_start) AS INTEGER) AS year, f.account_id
      FROM fact_account_monthly f JOIN dim_account d USING (account_id) WHERE f.n_transactions > 0)
SELECT g.cohort_year, g.year, g.n_accounts, COUNT(a.account_id) AS n_active,
       100.0 * COUNT(a.account_id) / g.n_accounts AS retention_pct
FROM g LEFT JOIN a USING (cohort_year, year) GROUP BY 1, 2, 3
