SELECT 'k_symbol' AS by_column, k_symbol AS value, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE operation IS NULL) AS n_null_operation,
       100.0 * COUNT(*) FILTER (WHERE operation IS NULL) / COUNT(*) AS pct_null_operation FROM trans GROUP BY k_symbol
UNION ALL
SELECT 'type', type, COUNT(*), COUNT(*) FILTER (WHERE operation IS NULL), 100.0 * COUNT(*) FILTER (WHERE operation IS NULL) / COUNT(*)
FROM trans GROUP BY type
