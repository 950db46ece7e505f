WITH t AS (SELECT trans_id, ingested_at, make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS d FROM trans),
f AS (SELECT trans_id, MIN(ingested_at) AS first_at FROM trans GROUP BY 1),
r AS (SELECT t.*, CAST(ingested_at AS DATE) - d AS lag_days, ingested_at > first_at AS redelivered FROM t JOIN f USING (trans_id))
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag_days > 2) AS n_late,
       COUNT(*) FILTER (WHERE lag_days > 30) AS n_very_late, CAST(MAX(lag_days) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE redelivered) AS n_redelivered,
       COUNT(*) - COUNT(DISTINCT (trans_id, ingested_at)) AS n_repeated
FROM r GROUP BY 1
