SELECT d.A1 AS district_id, d.A2 AS district_name, COUNT(a.account_id) AS n_accounts,
       100.0 * COUNT(a.account_id) / (SELECT COUNT(*) FROM bank_account) AS pct_accounts
FROM district d LEFT JOIN bank_account a ON a.district_id = d.A1
WHERE TRY_CAST(d.A12 AS DECIMAL(38,10)) IS NULL OR TRY_CAST(d.A15 AS DECIMAL(38,10)) IS NULL
GROUP BY 1, 2
