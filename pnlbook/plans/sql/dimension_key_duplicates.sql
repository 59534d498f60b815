SELECT 'users' AS table_name, CAST(login AS VARCHAR) AS key_value, count(*) AS row_count FROM users WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1
UNION ALL
SELECT 'account_groups' AS table_name, CAST(group_name AS VARCHAR) AS key_value, count(*) AS row_count FROM account_groups WHERE group_name IS NOT NULL GROUP BY group_name HAVING count(*) > 1
UNION ALL
SELECT 'instruments' AS table_name, CAST(symbol AS VARCHAR) AS key_value, count(*) AS row_count FROM instruments WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'live_rates' AS table_name, CAST(currency AS VARCHAR) AS key_value, count(*) AS row_count FROM live_rates WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 1
UNION ALL
SELECT 'fx_rates' AS table_name, CAST(currency AS VARCHAR) AS key_value, count(*) AS row_count FROM fx_rates WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 1
UNION ALL
SELECT 'account_mappings' AS table_name, CAST(login AS VARCHAR) AS key_value, count(*) AS row_count FROM account_mappings WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1
