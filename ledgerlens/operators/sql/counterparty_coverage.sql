WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST),
b AS (SELECT *, NULLIF(regexp_replace(bank, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS tb FROM t)
SELECT COUNT(*) AS n_rows, 100.0 * COUNT(*) FILTER (WHERE bank IS NULL) / COUNT(*) AS pct_bank_null,
       100.0 * COUNT(*) FILTER (WHERE account IS NULL) / COUNT(*) AS pct_account_null,
       COUNT(tb) AS n_with_bank, COUNT(DISTINCT tb) AS n_banks
FROM b
