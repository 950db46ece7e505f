WITH t AS (SELECT *, make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS d FROM (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST)),
l AS (SELECT type, amount, balance - LAG(balance) OVER w AS delta, ROW_NUMBER() OVER w AS rn
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY d, trans_id))
SELECT type, COUNT(*) AS n_rows,
       AVG(CASE WHEN abs(delta - amount) < 0.01 THEN 1.0 ELSE 0.0 END) AS share_up,
       AVG(CASE WHEN abs(delta + amount) < 0.01 THEN 1.0 ELSE 0.0 END) AS share_down
FROM l WHERE rn > 1 GROUP BY type
