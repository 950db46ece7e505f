-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly account_risk_features dim_account
WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST),
o AS (SELECT account_id, amount, NULLIF(regexp_replace(bank, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank
      FROM t WHERE operation = 'PREVOD NA UCET'
        AND make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
                      CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) BETWEEN DATE '1998-09-01' AND DATE '1998-12-31'
        AND account_id IN (SELECT account_id FROM dim_account WHERE risk_reason_code = 'DECLINING'))
SELECT bank, COUNT(DISTINCT account_id) AS n_accounts, COUNT(*) AS n_transfers,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_out, 100.0 * SUM(amount) / NULLIF(SUM(SUM(amount)) OVER (), 0) AS pct_amount
FROM o GROUP BY 1
