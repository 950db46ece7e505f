-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
WITH c(cohort) AS (VALUES ('at_risk'), ('active')),
per AS (
    SELECT CASE WHEN risk_segment_code IN ('WARNING', 'DORMANT') THEN 'at_risk' ELSE 'active' END AS cohort,
           COUNT(*) AS n_accounts, AVG(CASE WHEN penalty_count > 0 THEN 100.0 ELSE 0.0 END) AS pct_ever_penalised,
           AVG(CAST(tenure_months AS DOUBLE)) AS avg_tenure_months
    FROM dim_account WHERE risk_segment_code IN ('WARNING', 'DORMANT', 'ACTIVE') GROUP BY 1)
SELECT c.cohort, COALESCE(per.n_accounts, 0) AS n_accounts, per.pct_ever_penalised, per.avg_tenure_months,
       (SELECT pct_ever_penalised FROM per WHERE cohort = 'at_risk')
         / NULLIF((SELECT pct_ever_penalised FROM per WHERE cohort = 'active'), 0) AS penalty_ratio
FROM c LEFT JOIN per USING (cohort)
