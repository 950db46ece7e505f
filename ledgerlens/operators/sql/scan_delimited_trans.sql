SELECT * REPLACE (NULLIF(k_symbol, '') AS k_symbol) FROM trans
