-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly
WITH months AS (SELECT CAST(m AS DATE) AS as_of_month FROM generate_series(DATE '1998-01-01', DATE '1998-12-01', INTERVAL 1 MONTH) g(m)),
s AS (
    SELECT x.as_of_month, f.account_id,
           MAX(CASE WHEN f.n_transactions > 0 THEN f.month_start END) AS last_active,
           MAX(CASE WHEN f.month_start = x.as_of_month THEN f.end_balance END) AS t0,
           MAX(CASE WHEN f.month_start = x.as_of_month - INTERVAL 1 MONTH THEN f.end_balance END) AS t1,
           MAX(CASE WHEN f.month_start = x.as_of_month - INTERVAL 2 MONTH THEN f.end_balance END) AS t2,
           MAX(CASE WHEN f.month_start = x.as_of_month - INTERVAL 3 MONTH THEN f.end_balance END) AS t3
    FROM months x JOIN fact_account_monthly f ON f.month_start <= x.as_of_month
    JOIN silver_account a ON a.account_id = f.account_id AND a.opened_date <= x.as_of_month + INTERVAL 1 MONTH - INTERVAL 1 DAY
    GROUP BY 1, 2),
l AS (SELECT *, 12 * (year(as_of_month) - year(last_active)) + month(as_of_month) - month(last_active) AS mi FROM s)
SELECT as_of_month,
       CASE WHEN mi >= 6 THEN 'DORMANT' WHEN mi >= 3 OR (t0 < t1 AND t1 < t2 AND t2 < t3) THEN 'WARNING' ELSE 'ACTIVE' END AS risk_segment_code,
       COUNT(*) AS n_accounts, CAST(COALESCE(SUM(t0), 0) AS DECIMAL(28,2)) AS balance
FROM l GROUP BY 1, 2
