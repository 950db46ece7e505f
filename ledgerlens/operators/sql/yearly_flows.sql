-- needs: silver_trans silver_disp silver_account fact_transaction
WITH y AS (
    SELECT CAST(year(trans_date) AS INTEGER) AS year, COUNT(*) AS n_transactions,
           CAST(SUM(CASE WHEN direction = 'Credit' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS money_in,
           CAST(SUM(CASE WHEN direction = 'Debit' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS money_out,
           CAST(SUM(signed_amount) AS DECIMAL(28,2)) AS net_flow
    FROM fact_transaction GROUP BY 1)
SELECT *, n_transactions / FIRST_VALUE(n_transactions) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS volume_multiple
FROM y
