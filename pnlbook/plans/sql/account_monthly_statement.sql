WITH entries AS (
  SELECT t.login, g.currency, date_trunc('month', to_timestamp(t.closing_time))::DATE AS month, t.cmd, t.profit,
         t.profit + t.commission + t.storage AS net,
         CASE WHEN t.note ILIKE '%IAC%' THEN 'inactivity' WHEN t.note ILIKE '%INT0%' THEN 'interest'
              WHEN t.note ILIKE '%balance from bonus%' THEN 'from bonus' WHEN t.note ILIKE '%balance fixed%' THEN 'fixed'
              WHEN t.note ILIKE '%fee #%' THEN 'fee' ELSE 'deposit' END AS kind
  FROM trades t JOIN users u ON u.login = t.login JOIN account_groups g ON g.group_name = u.group_name
  WHERE g.currency IS NOT NULL AND NOT contains(lower(u.group_name), 'test')
    AND t.cmd IN (0, 1, 6, 7) AND t.closing_time > 0
), months AS (
  SELECT login, month, currency,
         coalesce(sum(profit) FILTER (cmd = 6 AND kind = 'deposit'), 0) AS deposits,
         coalesce(sum(profit) FILTER (cmd = 6 AND kind = 'from bonus'), 0) AS balance_from_bonus,
         coalesce(sum(profit) FILTER (cmd = 7), 0) AS bonus,
         coalesce(sum(profit) FILTER (cmd = 6 AND kind = 'fixed'), 0) AS balance_fixed,
         coalesce(sum(profit) FILTER (cmd = 6 AND kind = 'inactivity'), 0) AS inactivity_fee,
         coalesce(sum(profit) FILTER (cmd = 6 AND kind = 'interest'), 0) AS interest,
         coalesce(sum(profit) FILTER (cmd = 6 AND kind = 'fee'), 0) AS brokeree_fee,
         coalesce(sum(net) FILTER (cmd IN (0, 1)), 0) AS close_trade_totals
  FROM entries GROUP BY ALL
), balances AS (
  SELECT *, deposits + balance_from_bonus + bonus + balance_fixed + inactivity_fee + interest + brokeree_fee
            + close_trade_totals AS moved FROM months
)
SELECT login, month, currency, sum(moved) OVER upto - moved AS opening_balance, deposits, balance_from_bonus, bonus,
       balance_fixed, inactivity_fee, interest, brokeree_fee, close_trade_totals, sum(moved) OVER upto AS closing_balance
FROM balances WINDOW upto AS (PARTITION BY login ORDER BY month)
