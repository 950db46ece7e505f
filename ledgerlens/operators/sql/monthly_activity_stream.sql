-- needs: silver_trans
SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month_start, COUNT(*) AS n_transactions,
       CAST(SUM(CASE WHEN direction = 'Credit' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS money_in,
       CAST(SUM(CASE WHEN direction = 'Debit' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS money_out,
       CAST(SUM(CASE WHEN direction = 'Debit' THEN -amount ELSE amount END) AS DECIMAL(28,2)) AS net_flow,
       COUNT(*) FILTER (WHERE purpose = 'Penalty interest') AS n_penalty,
       MAX(CASE WHEN balance < 0 THEN 1 ELSE 0 END) AS had_negative_balance,
       arg_max(balance, (trans_date, trans_id)) FILTER (WHERE balance IS NOT NULL) AS end_balance
FROM silver_trans GROUP BY 1, 2
