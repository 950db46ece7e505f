WITH m AS (SELECT (birth_number // 100) % 100 AS m FROM client),
c AS (SELECT CASE WHEN m <= 12 THEN 'low' ELSE 'high' END AS cluster, MIN(m) AS min_month, MAX(m) AS max_month, COUNT(*) AS n_clients
      FROM m WHERE m IS NOT NULL GROUP BY 1),
k(cluster) AS (VALUES ('low'), ('high'))
SELECT k.cluster, c.min_month, c.max_month, COALESCE(c.n_clients, 0) AS n_clients,
       COALESCE(c.n_clients, 0) / (SELECT COUNT(*) FROM client) AS share,
       (SELECT min_month FROM c WHERE cluster = 'high') - (SELECT min_month FROM c WHERE cluster = 'low') AS gap
FROM k LEFT JOIN c USING (cluster)
