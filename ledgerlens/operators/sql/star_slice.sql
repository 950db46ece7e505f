-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account silver_client silver_district
WITH fem AS (SELECT client_id FROM silver_client WHERE gender = 'Female' AND client_id IN (SELECT client_id FROM silver_disp))
SELECT CAST(year(f.trans_date) AS INTEGER) AS year, d.region, a.risk_segment_code, COUNT(*) AS n_transactions,
       CAST(SUM(CASE WHEN f.direction = 'Credit' THEN f.amount ELSE 0 END) AS DECIMAL(28,2)) AS money_in,
       CAST(SUM(CASE WHEN f.direction = 'Debit' THEN f.amount ELSE 0 END) AS DECIMAL(28,2)) AS money_out,
       CAST(SUM(f.signed_amount) AS DECIMAL(28,2)) AS net_flow, COUNT(DISTINCT f.client_id) AS n_clients
FROM fact_transaction f JOIN fem c ON c.client_id = f.client_id JOIN dim_account a ON a.account_id = f.account_id
     JOIN silver_district d ON d.district_id = f.district_id
GROUP BY 1, 2, 3
