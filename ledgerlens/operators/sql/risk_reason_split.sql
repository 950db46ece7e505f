-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
SELECT risk_reason, risk_reason_code, COUNT(*) AS n_accounts, CAST(SUM(COALESCE(current_balance, 0)) AS DECIMAL(28,2)) AS balance,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct_accounts
FROM dim_account WHERE risk_segment_code IN ('WARNING', 'DORMANT') GROUP BY 1, 2
