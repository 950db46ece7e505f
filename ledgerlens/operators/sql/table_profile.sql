-- Every cell of the eight raw tables as text, then counted per column.
WITH cells AS (
    SELECT 'district' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM district) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bank_account' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'client' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM client) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'disp' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM disp) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trans' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM trans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'loan' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM loan) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'card' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM card) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'standing_order' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM standing_order) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
           CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           CAST(COUNT(*) OVER (PARTITION BY table_name) AS INTEGER) AS n_columns
    FROM information_schema.columns WHERE table_name IN ('district', 'bank_account', 'client', 'disp', 'trans', 'loan', 'card', 'standing_order'))
SELECT c.table_name, c.column_name, c.position, c.data_type, COUNT(*) AS n_rows, c.n_columns,
       COUNT(*) FILTER (WHERE x.value IS NULL) AS n_null, COUNT(DISTINCT x.value) AS n_distinct
FROM cols c JOIN cells x USING (table_name, column_name)
GROUP BY c.table_name, c.column_name, c.position, c.data_type, c.n_columns
