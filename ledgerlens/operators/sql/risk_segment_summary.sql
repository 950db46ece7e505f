-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
SELECT risk_segment, risk_segment_code, risk_segment_code IN ('WARNING', 'DORMANT') AS is_at_risk,
       COUNT(*) AS n_accounts, CAST(SUM(COALESCE(current_balance, 0)) AS DECIMAL(28,2)) AS balance,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct_accounts,
       100.0 * SUM(COALESCE(current_balance, 0)) / NULLIF(SUM(SUM(COALESCE(current_balance, 0))) OVER (), 0) AS pct_balance
FROM dim_account GROUP BY 1, 2
