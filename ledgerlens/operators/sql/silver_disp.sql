SELECT disp_id, client_id, account_id FROM disp WHERE type = 'OWNER'
