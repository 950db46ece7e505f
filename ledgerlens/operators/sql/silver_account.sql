SELECT account_id, district_id,
       CASE frequency WHEN 'POPLATEK MESICNE' THEN 'Monthly' WHEN 'POPLATEK TYDNE' THEN 'Weekly'
                      WHEN 'POPLATEK PO OBRATU' THEN 'After transaction' ELSE frequency END AS statement_frequency,
       make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
                 CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS opened_date
FROM bank_account
