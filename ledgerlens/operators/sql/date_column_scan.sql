SELECT 'bank_account' AS table_name, 'date' AS column_name, 'bigint' AS data_type, CAST(MIN(date) AS VARCHAR) AS sample FROM bank_account
UNION ALL SELECT 'trans', 'date', 'bigint', CAST(MIN(date) AS VARCHAR) FROM trans
UNION ALL SELECT 'loan', 'date', 'bigint', CAST(MIN(date) AS VARCHAR) FROM loan
UNION ALL SELECT 'card', 'issued', 'string', MIN(issued) FROM card
