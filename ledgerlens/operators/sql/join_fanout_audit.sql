SELECT 'bank_account' AS right_table, (SELECT COUNT(*) FROM trans) AS n_left,
       (SELECT COUNT(*) FROM trans t JOIN bank_account a ON t.account_id = a.account_id) AS n_joined,
       (SELECT COUNT(*) FROM trans t JOIN bank_account a ON t.account_id = a.account_id) - (SELECT COUNT(*) FROM trans) AS n_added
UNION ALL
SELECT 'disp', (SELECT COUNT(*) FROM trans), (SELECT COUNT(*) FROM trans t JOIN disp d ON t.account_id = d.account_id),
       (SELECT COUNT(*) FROM trans t JOIN disp d ON t.account_id = d.account_id) - (SELECT COUNT(*) FROM trans)
