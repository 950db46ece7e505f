SELECT a.frequency, COUNT(*) AS n_transactions, SUM(t.amount) AS amount
FROM trans t JOIN bank_account a ON t.account_id = a.account_id
GROUP BY a.frequency
