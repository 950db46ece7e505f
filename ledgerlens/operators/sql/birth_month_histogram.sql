SELECT (birth_number // 100) % 100 AS encoded_month, COUNT(*) AS n_clients FROM client GROUP BY 1
