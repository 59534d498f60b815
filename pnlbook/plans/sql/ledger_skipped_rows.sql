SELECT t.ticket, t.login, t.cmd,
       CASE WHEN u.login IS NULL THEN 'no_user'
            WHEN u.group_name IS NULL OR g.group_name IS NULL THEN 'no_group'
            WHEN translate(u.group_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%test%' THEN 'test_group'
            WHEN g.currency IS NULL THEN 'no_currency'
            WHEN t.cmd NOT IN (0, 1, 6, 7) THEN 'ignored_cmd'
            WHEN t.cmd IN (0, 1) AND (t.profit IS NULL OR t.commission IS NULL OR t.storage IS NULL) THEN 'null_amount'
            WHEN t.cmd IN (0, 1) AND t.symbol IS NULL THEN 'no_symbol'
            WHEN t.cmd IN (0, 1) AND fr.currency IS NULL THEN 'no_rate' END AS reason
FROM trades t LEFT JOIN users u ON u.login = t.login
              LEFT JOIN account_groups g ON g.group_name = u.group_name
              LEFT JOIN fx_rates fr ON fr.currency = g.currency
WHERE reason IS NOT NULL
