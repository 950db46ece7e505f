-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features
WITH coded AS (
    SELECT a.account_id, a.district_id, a.statement_frequency, a.opened_date, CAST(year(a.opened_date) AS INTEGER) AS opened_year,
           r.last_transaction_month, r.months_inactive, r.current_balance, r.balance_declining_3m, r.tenure_months,
           r.penalty_count,
           CASE WHEN r.months_inactive >= 6 THEN 'DORMANT'
                WHEN r.months_inactive >= 3 OR r.balance_declining_3m THEN 'WARNING' ELSE 'ACTIVE' END AS risk_segment_code,
           CASE WHEN r.current_balance >= 100000 THEN 'VERY_HIGH' WHEN r.current_balance >= 50000 THEN 'HIGH'
                WHEN r.current_balance >= 20000 THEN 'MEDIUM' ELSE 'LOW' END AS balance_tier_code,
           CASE WHEN r.months_inactive >= 3 THEN 'STOPPED' WHEN r.balance_declining_3m THEN 'DECLINING'
                ELSE 'NONE' END AS risk_reason_code
    FROM silver_account a LEFT JOIN account_risk_features r USING (account_id))
SELECT account_id, district_id, statement_frequency, opened_date, opened_year, last_transaction_month,
       months_inactive, current_balance, balance_declining_3m, tenure_months, penalty_count,
       CASE risk_segment_code WHEN 'ACTIVE' THEN '1. Hoạt động' WHEN 'WARNING' THEN '2. Cảnh báo'
            ELSE '3. Ngủ đông' END AS risk_segment, risk_segment_code,
       CASE balance_tier_code WHEN 'VERY_HIGH' THEN '1. Rất cao (≥100k)' WHEN 'HIGH' THEN '2. Cao (50–100k)'
            WHEN 'MEDIUM' THEN '3. Trung bình (20–50k)' ELSE '4. Thấp (<20k)' END AS balance_tier, balance_tier_code,
       CASE risk_reason_code WHEN 'NONE' THEN '0. Không có dấu hiệu' WHEN 'DECLINING' THEN '1. Số dư giảm 3 tháng'
            ELSE '2. Ngừng giao dịch' END AS risk_reason, risk_reason_code
FROM coded
