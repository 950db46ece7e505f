-- Value counts of every raw column with 2 to 12 distinct non-NULL values.
WITH cells AS (
    SELECT 'district' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM district) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bank_account' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'client' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM client) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'disp' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM disp) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trans' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM trans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'loan' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM loan) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'card' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM card) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'standing_order' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM standing_order) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
picked AS (SELECT table_name, column_name FROM cells GROUP BY 1, 2 HAVING COUNT(DISTINCT value) BETWEEN 2 AND 12)
SELECT table_name, column_name, value, COUNT(*) AS n_rows
FROM cells JOIN picked USING (table_name, column_name)
GROUP BY 1, 2, 3
