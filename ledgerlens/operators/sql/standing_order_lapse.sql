WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST),
x AS (SELECT account_id, NULLIF(regexp_replace(bank, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank, account AS account_to,
             make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
                       CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS d
      FROM t WHERE operation = 'PREVOD NA UCET'),
o AS (SELECT DISTINCT account_id, NULLIF(regexp_replace(bank_to, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank, account_to
      FROM standing_order),
p AS (SELECT x.account_id, x.bank, x.account_to,
             COUNT(*) FILTER (WHERE d >= DATE '1997-10-01' AND d < DATE '1998-10-01') AS n_before,
             COUNT(*) FILTER (WHERE d >= DATE '1998-10-01' AND d <= DATE '1998-12-31') AS n_recent,
             MAX(d) FILTER (WHERE d >= DATE '1997-10-01' AND d <= DATE '1998-12-31') AS last_transfer_date
      FROM x JOIN o ON o.account_id = x.account_id AND o.bank = x.bank AND o.account_to = x.account_to
      GROUP BY 1, 2, 3)
SELECT account_id, bank, account_to, n_before, last_transfer_date FROM p WHERE n_before > 0 AND n_recent = 0
