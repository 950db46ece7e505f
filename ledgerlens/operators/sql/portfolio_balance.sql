-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly
WITH per_month AS (SELECT month_start, SUM(end_balance) AS total FROM fact_account_monthly GROUP BY 1),
per_year AS (
    SELECT CAST(date_trunc('year', month_start) AS DATE) AS period_start, MAX(month_start) AS last_month,
           CAST(arg_max(total, month_start) AS DECIMAL(28,2)) AS closing_balance
    FROM per_month GROUP BY 1)
SELECT a.period_start, a.last_month, a.closing_balance, b.closing_balance AS prior_closing_balance,
       100.0 * (a.closing_balance - b.closing_balance) / NULLIF(b.closing_balance, 0) AS growth_pct
FROM per_year a LEFT JOIN per_year b ON b.period_start = a.period_start - INTERVAL 1 YEAR
