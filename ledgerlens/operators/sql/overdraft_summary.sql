SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE balance < 0) AS n_negative,
       100.0 * COUNT(*) FILTER (WHERE balance < 0) / COUNT(*) AS pct_negative,
       COUNT(DISTINCT account_id) FILTER (WHERE balance < 0) AS n_accounts_negative,
       MIN(balance) FILTER (WHERE balance < 0) AS min_balance
FROM trans
