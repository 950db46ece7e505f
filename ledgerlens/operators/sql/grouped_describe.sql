SELECT type, COUNT(amount) AS n, AVG(CAST(amount AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS std,
       MIN(CAST(amount AS DOUBLE)) AS min, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median, quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q75,
       MAX(CAST(amount AS DOUBLE)) AS max
FROM trans GROUP BY type
