SELECT type, operation, COUNT(*) AS n_rows,
       CAST(ROUND(CAST(COUNT(*) AS DECIMAL(38,10)) * 100 / SUM(COUNT(*)) OVER (), 2) AS DOUBLE) AS pct
FROM trans GROUP BY type, operation
