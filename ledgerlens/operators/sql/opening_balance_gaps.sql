-- needs: silver_trans silver_disp silver_account fact_transaction
WITH f AS (SELECT DISTINCT ON (trans_id) * FROM fact_transaction),
firsts AS (SELECT account_id, arg_min((trans_id, trans_date, balance, signed_amount), (trans_date, trans_id)) AS p FROM f GROUP BY 1)
SELECT account_id, p[1] AS first_trans_id, p[2] AS first_date, p[3] AS first_balance, p[4] AS first_signed_amount,
       CAST(p[3] - p[4] AS DECIMAL(19,2)) AS unposted_amount
FROM firsts WHERE p[3] <> p[4]
