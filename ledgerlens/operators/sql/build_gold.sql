-- needs: silver_district silver_client silver_trans silver_disp silver_account fact_transaction fact_account_monthly dim_client
SELECT 'dim_date' AS table_name, CAST(DATE '1998-12-31' - DATE '1993-01-01' + 1 AS BIGINT) AS n_rows
UNION ALL SELECT 'dim_district', COUNT(*) FROM silver_district
UNION ALL SELECT 'dim_client', COUNT(*) FROM dim_client
UNION ALL SELECT 'dim_account', COUNT(*) FROM silver_account
UNION ALL SELECT 'fact_transaction', COUNT(*) FROM fact_transaction
UNION ALL SELECT 'fact_account_monthly', COUNT(*) FROM fact_account_monthly
