-- needs: silver_trans closing_balance
WITH a AS (SELECT CAST(SUM(closing_balance) AS DECIMAL(28,2)) AS b FROM closing_balance),
l AS (SELECT CAST(COALESCE(SUM(c.closing_balance), 0) AS DECIMAL(28,2)) AS b FROM disp d JOIN closing_balance c USING (account_id)),
o AS (SELECT CAST(COALESCE(SUM(c.closing_balance), 0) AS DECIMAL(28,2)) AS b FROM disp d JOIN closing_balance c USING (account_id) WHERE d.type = 'OWNER')
SELECT a.b AS balance_alone, l.b AS balance_all_links, o.b AS balance_owner_links,
       100.0 * CAST(l.b - o.b AS DOUBLE) / NULLIF(o.b, 0) AS inflation_pct
FROM a, l, o
