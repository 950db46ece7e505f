WITH counts(table_name, n_rows) AS (
    SELECT 'district', COUNT(*) FROM district UNION ALL SELECT 'bank_account', COUNT(*) FROM bank_account
    UNION ALL SELECT 'client', COUNT(*) FROM client UNION ALL SELECT 'disp', COUNT(*) FROM disp
    UNION ALL SELECT 'trans', COUNT(*) FROM trans UNION ALL SELECT 'loan', COUNT(*) FROM loan
    UNION ALL SELECT 'card', COUNT(*) FROM card UNION ALL SELECT 'standing_order', COUNT(*) FROM standing_order),
expected(table_name, expected_rows) AS (VALUES ('bank_account', 4500), ('card', 892), ('client', 5369), ('disp', 5369),
    ('district', 77), ('loan', 682), ('standing_order', 6471), ('trans', 1056320))
SELECT table_name, n_rows, CAST(expected_rows AS BIGINT) AS expected_rows, n_rows = expected_rows AS matches
FROM counts LEFT JOIN expected USING (table_name)
