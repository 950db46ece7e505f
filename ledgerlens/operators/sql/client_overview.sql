-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features silver_client dim_account
WITH links AS (SELECT DISTINCT d.client_id, d.account_id, d.type FROM disp d JOIN bank_account b ON b.account_id = d.account_id),
own AS (SELECT client_id, account_id FROM links WHERE type = 'OWNER')
SELECT c.client_id, c.gender, c.birth_date,
       (SELECT count(*) FROM own o WHERE o.client_id = c.client_id) AS n_owned,
       (SELECT count(*) FROM links l WHERE l.client_id = c.client_id AND l.type = 'DISPONENT') AS n_authorised,
       coalesce((SELECT sum(coalesce(a.current_balance, 0)) FROM own o JOIN dim_account a USING (account_id) WHERE o.client_id = c.client_id), 0) AS balance,
       (SELECT count(*) FROM own o JOIN dim_account a USING (account_id) WHERE o.client_id = c.client_id AND a.risk_segment_code IN ('WARNING', 'DORMANT')) AS n_at_risk,
       (SELECT count(*) FROM card k JOIN disp d ON d.disp_id = k.disp_id WHERE d.client_id = c.client_id) AS n_cards,
       (SELECT count(*) FROM own o JOIN loan l USING (account_id) WHERE o.client_id = c.client_id AND l.status IN ('C', 'D')) AS n_running_loans,
       coalesce((SELECT sum(l.amount) FROM own o JOIN loan l USING (account_id) WHERE o.client_id = c.client_id AND l.status IN ('C', 'D')), 0) AS running_loan_amount,
       (SELECT count(*) FROM own o JOIN standing_order s USING (account_id) WHERE o.client_id = c.client_id) AS n_standing_orders
FROM silver_client c
