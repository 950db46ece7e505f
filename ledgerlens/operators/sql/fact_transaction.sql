-- needs: silver_trans silver_disp silver_account
SELECT t.trans_id, t.trans_date, t.account_id, d.client_id, a.district_id, t.direction, t.operation, t.purpose,
       t.amount, CASE WHEN t.direction = 'Debit' THEN -t.amount ELSE t.amount END AS signed_amount, t.balance
FROM silver_trans t JOIN silver_disp d ON t.account_id = d.account_id
                    JOIN silver_account a ON t.account_id = a.account_id
