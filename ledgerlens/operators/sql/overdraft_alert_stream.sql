-- needs: silver_trans
SELECT s.trans_id, s.account_id, s.trans_date, s.amount, s.balance, f.first_ingested_at
FROM silver_trans s JOIN (SELECT trans_id, MIN(ingested_at) AS first_ingested_at FROM trans GROUP BY 1) f USING (trans_id)
WHERE s.balance < 0
