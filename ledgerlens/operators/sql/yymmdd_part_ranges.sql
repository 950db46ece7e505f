SELECT 'bank_account' AS table_name, 'date' AS column_name, MIN(date // 10000) AS yy_min, MAX(date // 10000) AS yy_max,
       MIN((date // 100) % 100) AS mm_min, MAX((date // 100) % 100) AS mm_max, MIN(date % 100) AS dd_min, MAX(date % 100) AS dd_max
FROM bank_account
UNION ALL SELECT 'trans', 'date', MIN(date // 10000), MAX(date // 10000), MIN((date // 100) % 100), MAX((date // 100) % 100), MIN(date % 100), MAX(date % 100) FROM trans
UNION ALL SELECT 'loan', 'date', MIN(date // 10000), MAX(date // 10000), MIN((date // 100) % 100), MAX((date // 100) % 100), MIN(date % 100), MAX(date % 100) FROM loan
UNION ALL SELECT 'client', 'birth_number', MIN(birth_number // 10000), MAX(birth_number // 10000), MIN((birth_number // 100) % 100),
       MAX((birth_number // 100) % 100), MIN(birth_number % 100), MAX(birth_number % 100) FROM client
