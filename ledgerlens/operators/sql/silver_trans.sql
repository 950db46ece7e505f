-- One row per trans_id, dates parsed, codes decoded.
SELECT trans_id, account_id,
       make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
                 CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS trans_date,
       CASE type WHEN 'PRIJEM' THEN 'Credit' WHEN 'VYDAJ' THEN 'Debit' WHEN 'VYBER' THEN 'Debit' ELSE type END AS direction,
       CASE WHEN operation IS NULL THEN 'Interest credit'
            WHEN operation = 'VYBER' THEN 'Cash withdrawal' WHEN operation = 'VKLAD' THEN 'Cash deposit'
            WHEN operation = 'PREVOD NA UCET' THEN 'Transfer out' WHEN operation = 'PREVOD Z UCTU' THEN 'Transfer in'
            WHEN operation = 'VYBER KARTOU' THEN 'Card withdrawal' ELSE operation END AS operation,
       amount, balance,
       CASE p WHEN 'UROK' THEN 'Interest credited' WHEN 'SANKC. UROK' THEN 'Penalty interest'
              WHEN 'SLUZBY' THEN 'Service fee' WHEN 'SIPO' THEN 'Household payment' WHEN 'DUCHOD' THEN 'Pension'
              WHEN 'POJISTNE' THEN 'Insurance payment' WHEN 'UVER' THEN 'Loan payment' ELSE p END AS purpose
FROM (SELECT *, NULLIF(regexp_replace(k_symbol, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS p
      FROM (SELECT DISTINCT ON (trans_id) * EXCLUDE (ingested_at) FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST))
