-- needs: fact_account_monthly
WITH s AS (
    SELECT account_id, month_start, end_balance AS t0,
           lag(end_balance, 1) OVER w AS t1, lag(end_balance, 2) OVER w AS t2, lag(end_balance, 3) OVER w AS t3,
           max(month_start) FILTER (n_transactions > 0) OVER w AS last_active
    FROM fact_account_monthly WINDOW w AS (PARTITION BY account_id ORDER BY month_start)),
c AS (SELECT *, 12 * (year(month_start) - year(last_active)) + month(month_start) - month(last_active) AS mi,
             coalesce(t0 < t1 AND t1 < t2 AND t2 < t3, false) AS falling FROM s),
r AS (SELECT account_id, month_start,
             CASE WHEN mi >= 6 THEN 'DORMANT' WHEN mi >= 3 OR falling THEN 'WARNING' ELSE 'ACTIVE' END AS seg,
             CASE WHEN mi >= 3 THEN 'STOPPED' WHEN falling THEN 'DECLINING' ELSE 'NONE' END AS reason FROM c),
-- Months of one version share the difference between their place in all months and in those of their state.
i AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month_start)
             - row_number() OVER (PARTITION BY account_id, seg, reason ORDER BY month_start) AS island FROM r)
SELECT account_id, valid_from, CASE WHEN last < DATE '1998-12-31' THEN last END AS valid_to,
       seg AS risk_segment_code, reason AS risk_reason_code, last = DATE '1998-12-31' AS is_current
FROM (SELECT account_id, seg, reason, island, min(month_start) AS valid_from, last_day(max(month_start)) AS last FROM i GROUP BY ALL)
