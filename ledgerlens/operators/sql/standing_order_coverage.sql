WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST),
x AS (SELECT account_id, NULLIF(regexp_replace(bank, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank, account AS account_to, amount
      FROM t WHERE operation = 'PREVOD NA UCET'),
o AS (SELECT DISTINCT account_id, NULLIF(regexp_replace(bank_to, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank, account_to
      FROM standing_order),
f AS (SELECT x.*, EXISTS (SELECT 1 FROM o WHERE o.account_id = x.account_id AND o.bank = x.bank
                            AND o.account_to = x.account_to) AS covered FROM x)
SELECT bank, COUNT(*) AS n_transfers, COUNT(*) FILTER (WHERE covered) AS n_covered,
       100.0 * COUNT(*) FILTER (WHERE covered) / COUNT(*) AS pct_covered,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_out,
       CAST(COALESCE(SUM(amount) FILTER (WHERE covered), 0) AS DECIMAL(28,2)) AS amount_covered,
       100.0 * COALESCE(SUM(amount) FILTER (WHERE covered), 0) / NULLIF(SUM(amount), 0) AS pct_amount_covered
FROM f GROUP BY bank
