-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
SELECT a.account_id, a.balance_tier_code, a.current_balance,
       a.account_id IN (SELECT account_id FROM loan) AS has_loan,
       (SELECT MIN(client_id) FROM disp d WHERE d.account_id = a.account_id AND d.type = 'OWNER') AS owner_client_id
FROM dim_account a
WHERE a.risk_segment_code = 'ACTIVE' AND a.balance_tier_code IN ('VERY_HIGH', 'HIGH')
  AND a.account_id NOT IN (SELECT d.account_id FROM disp d JOIN card c ON c.disp_id = d.disp_id)
