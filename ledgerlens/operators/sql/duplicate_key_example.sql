WITH top AS (SELECT account_id FROM disp GROUP BY 1 HAVING COUNT(*) > 1 ORDER BY COUNT(*) DESC, account_id LIMIT 1)
SELECT * FROM disp WHERE account_id IN (SELECT account_id FROM top)
