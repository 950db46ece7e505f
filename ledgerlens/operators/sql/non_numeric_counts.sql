SELECT 'A12' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE TRY_CAST(A12 AS DECIMAL(38,10)) IS NULL) AS n_non_numeric FROM district
UNION ALL SELECT 'A15', COUNT(*), COUNT(*) FILTER (WHERE TRY_CAST(A15 AS DECIMAL(38,10)) IS NULL) FROM district
