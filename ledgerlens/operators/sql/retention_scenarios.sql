-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
WITH s(scenario, balance_tier_code) AS (VALUES ('all', 'VERY_HIGH'), ('all', 'HIGH'), ('all', 'MEDIUM'), ('all', 'LOW'),
        ('high', 'HIGH'), ('high_medium', 'HIGH'), ('high_medium', 'MEDIUM'), ('low', 'LOW')),
r AS (SELECT * FROM dim_account WHERE risk_segment_code IN ('WARNING', 'DORMANT')),
per AS (SELECT s.scenario, COUNT(r.account_id) AS n, SUM(COALESCE(r.current_balance, 0)) AS b
        FROM s LEFT JOIN r USING (balance_tier_code) GROUP BY 1)
SELECT scenario, n AS n_accounts, CAST(COALESCE(b, 0) AS DECIMAL(28,2)) AS balance,
       CAST(COALESCE(b, 0) AS DOUBLE) / NULLIF(n, 0) AS balance_per_account,
       100.0 * n / NULLIF((SELECT COUNT(*) FROM r), 0) AS pct_workload,
       100.0 * COALESCE(b, 0) / NULLIF((SELECT SUM(COALESCE(current_balance, 0)) FROM r), 0) AS pct_money
FROM per
