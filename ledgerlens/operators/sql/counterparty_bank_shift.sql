WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id, ingested_at NULLS FIRST, account_id NULLS FIRST, date NULLS FIRST, type NULLS FIRST, operation NULLS FIRST, amount NULLS FIRST, balance NULLS FIRST, k_symbol NULLS FIRST, bank NULLS FIRST, account NULLS FIRST),
x AS (SELECT account_id, amount, NULLIF(regexp_replace(bank, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS bank,
             make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
                       CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS d
      FROM t WHERE operation = 'PREVOD NA UCET'),
b AS (SELECT bank,
             CAST(COALESCE(SUM(amount) FILTER (WHERE year(d) = 1997), 0) AS DECIMAL(28,2)) AS amount_prior,
             CAST(COALESCE(SUM(amount) FILTER (WHERE year(d) = 1998), 0) AS DECIMAL(28,2)) AS amount_current,
             COUNT(DISTINCT account_id) FILTER (WHERE year(d) = 1998) AS n_accounts_current
      FROM x WHERE year(d) IN (1997, 1998) AND d <= DATE '1998-12-31' GROUP BY bank)
SELECT bank, amount_prior, amount_current, n_accounts_current,
       100.0 * amount_prior / NULLIF(SUM(amount_prior) OVER (), 0) AS share_prior_pct,
       100.0 * amount_current / NULLIF(SUM(amount_current) OVER (), 0) AS share_current_pct,
       100.0 * amount_current / NULLIF(SUM(amount_current) OVER (), 0)
         - 100.0 * amount_prior / NULLIF(SUM(amount_prior) OVER (), 0) AS share_change_pp
FROM b
