-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
SELECT check_name, violations = 0 AS passed, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'fact_rows_preserved' AS check_name,
       abs((SELECT COUNT(*) FROM fact_transaction) - (SELECT COUNT(*) FROM silver_trans)) AS violations
UNION ALL SELECT 'one_owner_per_account',
       (SELECT COUNT(*) FROM silver_account a WHERE (SELECT COUNT(*) FROM silver_disp d WHERE d.account_id = a.account_id) <> 1)
UNION ALL SELECT 'owners_own_one_account', (SELECT COUNT(*) FROM (SELECT client_id FROM silver_disp GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'one_risk_row_per_account',
       abs((SELECT COUNT(*) FROM dim_account) - (SELECT COUNT(DISTINCT account_id) FROM silver_account))
       + (SELECT COUNT(*) FROM (SELECT account_id FROM dim_account GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'snapshot_gap_free',
       COALESCE((SELECT SUM(12 * (year(hi) - year(lo)) + month(hi) - month(lo) + 1 - k)
                 FROM (SELECT account_id, MIN(month_start) AS lo, MAX(month_start) AS hi, COUNT(DISTINCT month_start) AS k
                       FROM fact_account_monthly GROUP BY 1)), 0)
)
