-- needs: silver_trans
WITH l AS (SELECT *, LAG(balance) OVER w AS prev_balance, ROW_NUMBER() OVER w AS rn
           FROM silver_trans WINDOW w AS (PARTITION BY account_id ORDER BY trans_date, trans_id)),
e AS (SELECT *, CAST(CASE WHEN direction = 'Credit' THEN prev_balance + amount WHEN direction = 'Debit' THEN prev_balance - amount END
                     AS DECIMAL(19,2)) AS expected_balance FROM l WHERE rn > 1)
SELECT account_id, trans_id, trans_date, direction, amount, prev_balance, balance, expected_balance,
       CAST(balance - expected_balance AS DECIMAL(20,2)) AS diff
FROM e WHERE expected_balance IS NULL OR abs(balance - expected_balance) >= 0.01
