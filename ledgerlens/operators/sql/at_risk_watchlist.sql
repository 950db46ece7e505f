-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CASE WHEN risk_reason_code = 'DECLINING' THEN 0 ELSE 1 END,
                          current_balance DESC NULLS LAST, account_id) AS INTEGER) AS rank,
       account_id, risk_segment_code, risk_reason_code, current_balance, months_inactive, last_transaction_month, district_id
FROM dim_account WHERE risk_segment_code IN ('WARNING', 'DORMANT')
QUALIFY rank <= 100
