SELECT * FROM district WHERE TRY_CAST(A12 AS DECIMAL(38,10)) IS NULL OR TRY_CAST(A15 AS DECIMAL(38,10)) IS NULL
