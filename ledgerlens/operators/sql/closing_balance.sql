-- needs: silver_trans
SELECT account_id, arg_max(trans_id, (trans_date, trans_id)) AS last_trans_id, MAX(trans_date) AS last_date,
       arg_max(balance, (trans_date, trans_id)) AS closing_balance
FROM silver_trans WHERE balance IS NOT NULL GROUP BY 1
