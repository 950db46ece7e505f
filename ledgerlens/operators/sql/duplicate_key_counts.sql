SELECT 'disp' AS table_name, 'account_id' AS key_column, COUNT(*) AS n_rows, COUNT(DISTINCT ROW(account_id)) AS n_distinct,
       COUNT(*) - COUNT(DISTINCT ROW(account_id)) AS n_extra FROM disp
UNION ALL SELECT 'disp', 'client_id', COUNT(*), COUNT(DISTINCT ROW(client_id)), COUNT(*) - COUNT(DISTINCT ROW(client_id)) FROM disp
UNION ALL SELECT 'trans', 'trans_id', COUNT(*), COUNT(DISTINCT ROW(trans_id)), COUNT(*) - COUNT(DISTINCT ROW(trans_id)) FROM trans
