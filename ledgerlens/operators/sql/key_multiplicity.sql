SELECT k AS n_per_key, COUNT(*) AS n_keys FROM (SELECT account_id, COUNT(*) AS k FROM disp WHERE account_id IS NOT NULL GROUP BY 1) GROUP BY 1
