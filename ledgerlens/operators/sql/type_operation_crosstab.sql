SELECT type, COUNT(*) FILTER (WHERE operation = 'VKLAD') AS vklad, COUNT(*) FILTER (WHERE operation = 'PREVOD Z UCTU') AS prevod_z_uctu,
       COUNT(*) FILTER (WHERE operation = 'VYBER') AS vyber, COUNT(*) FILTER (WHERE operation = 'PREVOD NA UCET') AS prevod_na_ucet,
       COUNT(*) FILTER (WHERE operation = 'VYBER KARTOU') AS vyber_kartou, COUNT(*) FILTER (WHERE operation IS NULL) AS rong,
       COUNT(*) FILTER (WHERE operation NOT IN ('VKLAD', 'PREVOD Z UCTU', 'VYBER', 'PREVOD NA UCET', 'VYBER KARTOU')) AS other
FROM trans GROUP BY type
