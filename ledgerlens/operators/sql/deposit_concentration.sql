-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
WITH tiers(tier_rank, balance_tier_code) AS (VALUES (1, 'VERY_HIGH'), (2, 'HIGH'), (3, 'MEDIUM'), (4, 'LOW')),
per AS (SELECT balance_tier_code, COUNT(*) AS n, SUM(COALESCE(current_balance, 0)) AS b FROM dim_account GROUP BY 1),
t AS (SELECT tier_rank, balance_tier_code, COALESCE(n, 0) AS n_accounts, CAST(COALESCE(b, 0) AS DECIMAL(28,2)) AS balance
      FROM tiers LEFT JOIN per USING (balance_tier_code))
SELECT CAST(tier_rank AS INTEGER) AS tier_rank, balance_tier_code, n_accounts, balance,
       100.0 * n_accounts / NULLIF(SUM(n_accounts) OVER (), 0) AS pct_accounts,
       100.0 * balance / NULLIF(SUM(balance) OVER (), 0) AS pct_balance,
       SUM(n_accounts) OVER (ORDER BY tier_rank) AS cum_accounts,
       CAST(SUM(balance) OVER (ORDER BY tier_rank) AS DECIMAL(28,2)) AS cum_balance,
       100.0 * SUM(n_accounts) OVER (ORDER BY tier_rank) / NULLIF(SUM(n_accounts) OVER (), 0) AS cum_pct_accounts,
       100.0 * SUM(balance) OVER (ORDER BY tier_rank) / NULLIF(SUM(balance) OVER (), 0) AS cum_pct_balance
FROM t
