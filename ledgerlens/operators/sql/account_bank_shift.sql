WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST),
x AS (SELECT account_id, amount, NULLIF(regexp_replace(bank, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank,
             make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
                       CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS d
      FROM t WHERE operation = 'PREVOD NA UCET'),
b AS (SELECT account_id, year(d) AS y, bank, SUM(amount) AS amount FROM x
      WHERE year(d) IN (1997, 1998) AND d <= DATE '1998-12-31' AND bank IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, y ORDER BY amount DESC, bank) AS rn FROM b),
m AS (SELECT account_id,
             MAX(bank) FILTER (WHERE y = 1997) AS main_bank_prior,
             CAST(MAX(amount) FILTER (WHERE y = 1997) AS DECIMAL(28,2)) AS main_amount_prior,
             MAX(bank) FILTER (WHERE y = 1998) AS main_bank_current,
             CAST(MAX(amount) FILTER (WHERE y = 1998) AS DECIMAL(28,2)) AS main_amount_current
      FROM r WHERE rn = 1 GROUP BY 1)
SELECT * FROM m WHERE main_bank_prior IS NOT NULL AND main_bank_current IS NOT NULL AND main_bank_prior <> main_bank_current
