SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE k_symbol IS NULL) AS n_null, COUNT(*) FILTER (WHERE k_symbol = '') AS n_empty,
       COUNT(*) FILTER (WHERE k_symbol = ' ') AS n_single_space,
       COUNT(*) FILTER (WHERE k_symbol NOT IN ('', ' ') AND regexp_full_match(k_symbol, '\p{Zs}+')) AS n_other_blank
FROM trans
