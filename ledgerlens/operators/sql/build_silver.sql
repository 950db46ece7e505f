-- needs: silver_district silver_account silver_disp silver_client silver_trans
SELECT 'silver_district' AS table_name, COUNT(*) AS n_rows FROM silver_district
UNION ALL SELECT 'silver_account', COUNT(*) FROM silver_account
UNION ALL SELECT 'silver_disp', COUNT(*) FROM silver_disp
UNION ALL SELECT 'silver_client', COUNT(*) FROM silver_client
UNION ALL SELECT 'silver_trans', COUNT(*) FROM silver_trans
