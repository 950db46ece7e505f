-- needs: silver_trans
SELECT s.*, f.first_ingested_at
FROM silver_trans s JOIN (SELECT trans_id, MIN(ingested_at) AS first_ingested_at FROM trans GROUP BY 1) f USING (trans_id)
