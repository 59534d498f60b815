WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY valid_from DESC, change_id DESC) AS age FROM trade_changes
)
SELECT n.ticket, n.login, n.symbol, g.currency, n.valid_from, n.profit + n.commission + n.storage AS net,
       (n.profit + n.commission + n.storage) / r.fx_to_eur AS net_eur
FROM newest n JOIN users u ON u.login = n.login JOIN account_groups g ON g.group_name = u.group_name
LEFT JOIN live_rates r ON r.currency = g.currency
WHERE n.age = 1 AND n.cmd IN (0, 1) AND n.closing_time = 0
  AND g.currency IS NOT NULL AND NOT contains(lower(u.group_name), 'test')
