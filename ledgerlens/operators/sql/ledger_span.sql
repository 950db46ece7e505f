SELECT MIN(date) AS min_date, MAX(date) AS max_date, COUNT(DISTINCT account_id) AS n_accounts FROM trans
