-- The numeric columns of the eight raw tables, summarised one by one.
WITH cells AS (
    SELECT 'district' AS table_name, column_name, value FROM (SELECT CAST(A1 AS DOUBLE) AS A1, CAST(A4 AS DOUBLE) AS A4, CAST(A5 AS DOUBLE) AS A5, CAST(A6 AS DOUBLE) AS A6, CAST(A7 AS DOUBLE) AS A7, CAST(A8 AS DOUBLE) AS A8, CAST(A9 AS DOUBLE) AS A9, CAST(A10 AS DOUBLE) AS A10, CAST(A11 AS DOUBLE) AS A11, CAST(A13 AS DOUBLE) AS A13, CAST(A14 AS DOUBLE) AS A14, CAST(A16 AS DOUBLE) AS A16 FROM district) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bank_account' AS table_name, column_name, value FROM (SELECT CAST(account_id AS DOUBLE) AS account_id, CAST(district_id AS DOUBLE) AS district_id, CAST(date AS DOUBLE) AS date FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'client' AS table_name, column_name, value FROM (SELECT CAST(client_id AS DOUBLE) AS client_id, CAST(birth_number AS DOUBLE) AS birth_number, CAST(district_id AS DOUBLE) AS district_id FROM client) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'disp' AS table_name, column_name, value FROM (SELECT CAST(disp_id AS DOUBLE) AS disp_id, CAST(client_id AS DOUBLE) AS client_id, CAST(account_id AS DOUBLE) AS account_id FROM disp) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trans' AS table_name, column_name, value FROM (SELECT CAST(trans_id AS DOUBLE) AS trans_id, CAST(account_id AS DOUBLE) AS account_id, CAST(date AS DOUBLE) AS date, CAST(amount AS DOUBLE) AS amount, CAST(balance AS DOUBLE) AS balance, CAST(account AS DOUBLE) AS account FROM trans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'loan' AS table_name, column_name, value FROM (SELECT CAST(loan_id AS DOUBLE) AS loan_id, CAST(account_id AS DOUBLE) AS account_id, CAST(date AS DOUBLE) AS date, CAST(amount AS DOUBLE) AS amount, CAST(duration AS DOUBLE) AS duration, CAST(payments AS DOUBLE) AS payments FROM loan) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'card' AS table_name, column_name, value FROM (SELECT CAST(card_id AS DOUBLE) AS card_id, CAST(disp_id AS DOUBLE) AS disp_id FROM card) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'standing_order' AS table_name, column_name, value FROM (SELECT CAST(order_id AS DOUBLE) AS order_id, CAST(account_id AS DOUBLE) AS account_id, CAST(account_to AS DOUBLE) AS account_to, CAST(amount AS DOUBLE) AS amount FROM standing_order) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, COUNT(value) AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max
FROM cells GROUP BY 1, 2
