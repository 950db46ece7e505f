-- Postings set aside: each trans_id's earliest delivery if it is faulty, and later ones that differ from it.
WITH d AS (SELECT DISTINCT ON (trans_id, ingested_at) * FROM trans ORDER BY ALL),
f AS (SELECT *, row_number() OVER w AS nth, first_value(d.rest) OVER w AS first_rest
      FROM (SELECT *, row(account_id, date, type, operation, amount, balance, k_symbol, bank, account) AS rest FROM d) d
      WINDOW w AS (PARTITION BY trans_id ORDER BY ingested_at)),
r AS (SELECT *, CASE
    WHEN nth > 1 THEN CASE WHEN rest IS DISTINCT FROM first_rest THEN 'CONFLICTING_COPY' END
    WHEN try_strptime(lpad((CASE WHEN date // 10000 >= 69 THEN 19000000 ELSE 20000000 END + date)::VARCHAR, 8, '0'), '%Y%m%d') IS NULL THEN 'BAD_DATE'
    WHEN NOT EXISTS (FROM bank_account a WHERE a.account_id = f.account_id) THEN 'NO_ACCOUNT'
    WHEN NOT EXISTS (FROM disp p WHERE p.account_id = f.account_id AND p.type = 'OWNER') THEN 'NO_OWNER' END AS reason FROM f)
SELECT trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account, ingested_at, reason
FROM r WHERE reason IS NOT NULL
