-- needs: silver_account
SELECT CAST(year(opened_date) AS INTEGER) AS opened_year, COUNT(*) AS n_accounts FROM silver_account GROUP BY 1
