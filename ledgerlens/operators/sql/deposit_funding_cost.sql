-- needs: silver_trans fact_account_monthly
WITH y AS (SELECT account_id, year(month_start) AS year, count(*) AS n_months, avg(end_balance)::DOUBLE AS avg_balance FROM fact_account_monthly GROUP BY ALL),
p AS (SELECT account_id, year(trans_date) AS year, sum(amount) FILTER (purpose = 'Interest credited') AS interest,
             sum(amount) FILTER (purpose IN ('Service fee', 'Penalty interest')) AS charged FROM silver_trans GROUP BY ALL),
c AS (SELECT y.*, coalesce(interest, 0) AS interest_paid, coalesce(charged, 0) AS charges FROM y LEFT JOIN p USING (account_id, year))
SELECT account_id, year, n_months, avg_balance, interest_paid, charges, interest_paid - charges AS net_cost,
       CASE WHEN avg_balance > 0 THEN 100.0::DOUBLE * (interest_paid - charges)::DOUBLE / avg_balance * 12 / n_months END AS cost_pct
FROM c
