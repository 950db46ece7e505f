-- needs: silver_trans silver_disp silver_account silver_client silver_district fact_transaction dim_client
SELECT c.age_band_code, d.region, COUNT(*) AS n_transactions,
       CAST(SUM(CASE WHEN f.direction = 'Credit' THEN f.amount ELSE 0 END) AS DECIMAL(28,2)) AS money_in,
       CAST(SUM(CASE WHEN f.direction = 'Debit' THEN f.amount ELSE 0 END) AS DECIMAL(28,2)) AS money_out,
       CAST(SUM(f.signed_amount) AS DECIMAL(28,2)) AS net_flow, COUNT(DISTINCT f.client_id) AS n_clients
FROM fact_transaction f JOIN dim_client c ON c.client_id = f.client_id
     JOIN silver_district d ON d.district_id = f.district_id
GROUP BY 1, 2
