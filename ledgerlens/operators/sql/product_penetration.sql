SELECT COUNT(*) AS n_accounts,
       COUNT(*) FILTER (WHERE a.account_id IN (SELECT d.account_id FROM disp d JOIN card c ON c.disp_id = d.disp_id)) AS n_with_card,
       100.0 * COUNT(*) FILTER (WHERE a.account_id IN (SELECT d.account_id FROM disp d JOIN card c ON c.disp_id = d.disp_id)) / COUNT(*) AS pct_with_card,
       COUNT(*) FILTER (WHERE a.account_id IN (SELECT account_id FROM loan)) AS n_with_loan,
       100.0 * COUNT(*) FILTER (WHERE a.account_id IN (SELECT account_id FROM loan)) / COUNT(*) AS pct_with_loan
FROM bank_account a
