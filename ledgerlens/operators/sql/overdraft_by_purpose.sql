SELECT k_symbol, COUNT(*) AS n_rows FROM trans WHERE balance < 0 GROUP BY k_symbol
