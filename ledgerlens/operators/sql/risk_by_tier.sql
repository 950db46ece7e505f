-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
WITH tiers(balance_tier, balance_tier_code) AS (VALUES ('1. Rất cao (≥100k)', 'VERY_HIGH'), ('2. Cao (50–100k)', 'HIGH'),
        ('3. Trung bình (20–50k)', 'MEDIUM'), ('4. Thấp (<20k)', 'LOW')),
per AS (
    SELECT balance_tier_code, COUNT(*) AS n_accounts,
           COUNT(*) FILTER (WHERE risk_segment_code IN ('WARNING', 'DORMANT')) AS n_at_risk,
           SUM(CASE WHEN risk_segment_code IN ('WARNING', 'DORMANT') THEN COALESCE(current_balance, 0) ELSE 0 END) AS b
    FROM dim_account GROUP BY 1)
SELECT t.balance_tier, t.balance_tier_code, COALESCE(p.n_accounts, 0) AS n_accounts, COALESCE(p.n_at_risk, 0) AS n_at_risk,
       CAST(COALESCE(p.b, 0) AS DECIMAL(28,2)) AS at_risk_balance,
       100.0 * COALESCE(p.n_at_risk, 0) / NULLIF(SUM(COALESCE(p.n_at_risk, 0)) OVER (), 0) AS pct_of_at_risk_accounts,
       100.0 * COALESCE(p.b, 0) / NULLIF(SUM(COALESCE(p.b, 0)) OVER (), 0) AS pct_of_at_risk_balance
FROM tiers t LEFT JOIN per p USING (balance_tier_code)
