-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly
SELECT CAST(COALESCE(SUM(n_transactions), 0) AS BIGINT) AS n_transactions, COUNT(DISTINCT account_id) AS n_accounts,
       COUNT(DISTINCT month_start) AS n_calendar_months, COUNT(*) AS n_open_months,
       CAST(SUM(n_transactions) AS DOUBLE) / NULLIF(COUNT(DISTINCT account_id) * COUNT(DISTINCT month_start), 0) AS per_account_calendar_month,
       CAST(SUM(n_transactions) AS DOUBLE) / NULLIF(COUNT(*), 0) AS per_open_month
FROM fact_account_monthly
