SELECT 'disp' AS table_name, 'type' AS column_name, type AS value, COUNT(*) AS n_rows FROM disp GROUP BY type
UNION ALL SELECT 'bank_account', 'frequency', frequency, COUNT(*) FROM bank_account GROUP BY frequency
UNION ALL SELECT 'trans', 'k_symbol', k_symbol, COUNT(*) FROM trans GROUP BY k_symbol
