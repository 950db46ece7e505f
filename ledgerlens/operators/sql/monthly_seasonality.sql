-- needs: silver_trans silver_disp silver_account fact_transaction
WITH ym AS (
    SELECT year(trans_date) AS y, month(trans_date) AS m,
           SUM(CASE WHEN direction = 'Credit' THEN amount ELSE 0 END) AS money_in,
           SUM(CASE WHEN direction = 'Debit' THEN amount ELSE 0 END) AS money_out,
           SUM(signed_amount) AS net_flow, COUNT(*) AS n
    FROM fact_transaction GROUP BY 1, 2),
mm AS (
    SELECT CAST(m AS INTEGER) AS month, CAST(COUNT(*) AS INTEGER) AS n_years,
           AVG(CAST(money_in AS DOUBLE)) AS avg_money_in, AVG(CAST(money_out AS DOUBLE)) AS avg_money_out,
           AVG(CAST(net_flow AS DOUBLE)) AS avg_net_flow, AVG(CAST(n AS DOUBLE)) AS avg_transactions
    FROM ym GROUP BY 1)
SELECT a.*,
       100.0 * (a.avg_money_out - (SELECT AVG(b.avg_money_out) FROM mm b WHERE b.month <> a.month))
             / NULLIF((SELECT AVG(b.avg_money_out) FROM mm b WHERE b.month <> a.month), 0) AS money_out_vs_others_pct,
       100.0 * (a.avg_transactions - (SELECT AVG(b.avg_transactions) FROM mm b WHERE b.month <> a.month))
             / NULLIF((SELECT AVG(b.avg_transactions) FROM mm b WHERE b.month <> a.month), 0) AS transactions_vs_others_pct
FROM mm a
