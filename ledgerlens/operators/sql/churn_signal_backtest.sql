-- needs: fact_account_monthly account_risk_history
SELECT f.month_start AS as_of_month, h.risk_reason_code, count(*) AS n_accounts,
       count(*) FILTER (l.risk_segment_code = 'DORMANT') AS n_dormant_later,
       100.0::DOUBLE * count(*) FILTER (l.risk_segment_code = 'DORMANT') / count(*) AS dormant_pct
FROM fact_account_monthly f
JOIN account_risk_history h ON h.account_id = f.account_id AND f.month_start BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
JOIN account_risk_history l ON l.account_id = f.account_id
     AND f.month_start + INTERVAL 6 MONTH BETWEEN l.valid_from AND coalesce(l.valid_to, DATE '9999-12-31')
WHERE f.month_start <= DATE '1998-06-01' AND h.risk_segment_code <> 'DORMANT'
GROUP BY ALL
