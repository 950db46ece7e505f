-- needs: silver_trans silver_disp silver_account fact_transaction fact_account_monthly
WITH f AS (SELECT DISTINCT ON (trans_id) * FROM fact_transaction),
c AS (SELECT account_id, arg_max(balance, (trans_date, trans_id)) AS b FROM f WHERE balance IS NOT NULL GROUP BY 1),
t AS (SELECT (SELECT CAST(SUM(b) AS DECIMAL(28,2)) FROM c) AS closing_total,
             (SELECT CAST(SUM(signed_amount) AS DECIMAL(28,2)) FROM f) AS flow_total,
             (SELECT CAST(SUM(end_balance) AS DECIMAL(28,2)) FROM fact_account_monthly WHERE month_start = DATE '1998-12-01') AS snapshot_total)
SELECT closing_total, flow_total, CAST(closing_total - flow_total AS DECIMAL(28,2)) AS gap_flows,
       100.0 * CAST(closing_total - flow_total AS DOUBLE) / NULLIF(closing_total, 0) AS gap_flows_pct,
       snapshot_total, CAST(closing_total - snapshot_total AS DECIMAL(28,2)) AS gap_snapshot
FROM t
