SELECT table_name, string_agg(column_name, ', ' ORDER BY ordinal_position) AS columns
FROM information_schema.columns
WHERE table_name IN ('district', 'bank_account', 'client', 'disp', 'trans', 'loan', 'card', 'standing_order')
GROUP BY table_name
