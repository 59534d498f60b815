WITH acct AS (
  SELECT u.login, r.fx_to_eur
  FROM users u JOIN account_groups g ON g.group_name = u.group_name LEFT JOIN live_rates r ON r.currency = g.currency
  WHERE g.currency IS NOT NULL
    AND translate(u.group_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%test%'
), hours AS (
  SELECT range AS t, (range - 7201) // 86400 * 86400 + 7200 AS s
  FROM range(epoch(TIMESTAMP '2024-01-27 03:00')::BIGINT, epoch(TIMESTAMP '2024-03-01 20:00')::BIGINT + 1, 3600)
), spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY ticket ORDER BY valid_from, change_id) AS valid_to FROM trade_changes
), states AS (
  SELECT valid_from, coalesce(valid_to, 9e15::BIGINT) AS valid_to, closing_time, (profit + commission + storage)::DOUBLE / fx_to_eur AS eur
  FROM spans JOIN acct USING (login) WHERE cmd IN (0, 1)
), open_at AS (
  SELECT m, sum(eur) AS eur FROM (SELECT t AS m FROM hours UNION SELECT s FROM hours)
  JOIN states ON valid_from <= m AND m < valid_to AND closing_time = 0 GROUP BY m
), closed AS (
  SELECT t, sum(eur) AS eur FROM hours JOIN states ON valid_from <= t AND t < valid_to AND closing_time > s AND closing_time <= t GROUP BY t
), booked AS (
  SELECT t, sum(profit)::DOUBLE AS amount
  FROM hours JOIN trades ON modified_time > s AND modified_time <= t AND closing_time > s - 7200 JOIN acct USING (login)
  WHERE cmd IN (6, 7) AND (note LIKE '%IAC%' OR note IN ('INT01', 'INT001', 'balance fixed') OR note LIKE '%balance from bonus%' OR note LIKE 'fee #%')
  GROUP BY t
), parts AS (
  SELECT h.t, coalesce(o.eur, 0) - coalesce(p.eur, 0) AS open_change, coalesce(c.eur, 0) AS closed_pnl, coalesce(b.amount, 0) AS balance_pnl
  FROM hours h LEFT JOIN open_at o ON o.m = h.t LEFT JOIN open_at p ON p.m = h.s LEFT JOIN closed c ON c.t = h.t LEFT JOIN booked b ON b.t = h.t
)
SELECT t AS chart_time, open_change, closed_pnl, balance_pnl, 0 - (open_change + closed_pnl + balance_pnl) AS live_pnl_eur FROM parts
