WITH accounts AS (
  SELECT u.login, r.fx_to_eur AS rate
  FROM users u JOIN account_groups g ON g.group_name = u.group_name LEFT JOIN live_rates r ON r.currency = g.currency
  WHERE g.currency IS NOT NULL AND NOT contains(lower(u.group_name), 'test')
), days AS (
  SELECT d::DATE AS day, epoch(d) + 7200 AS starts, epoch(d) + 93600 AS ends
  FROM generate_series(TIMESTAMP '2024-01-27', TIMESTAMP '2024-03-01', INTERVAL 1 DAY) s(d)
), moments AS (
  SELECT starts AS at FROM days UNION SELECT ends FROM days
), states AS (
  SELECT m.at, c.login, c.cmd, c.closing_time, c.profit + c.commission + c.storage AS net,
         row_number() OVER (PARTITION BY m.at, c.ticket ORDER BY c.valid_from DESC, c.change_id DESC) AS age
  FROM moments m JOIN trade_changes c ON c.valid_from <= m.at
), opened AS (
  SELECT m.at, coalesce(sum(s.net / a.rate), 0) AS eur
  FROM moments m LEFT JOIN states s ON s.at = m.at AND s.age = 1 AND s.cmd IN (0, 1) AND s.closing_time = 0
  LEFT JOIN accounts a ON a.login = s.login GROUP BY m.at
), closed AS (
  SELECT d.day, sum((t.profit + t.commission + t.storage) / a.rate) AS eur
  FROM days d JOIN trades t ON t.cmd IN (0, 1) AND t.closing_time > d.starts AND t.closing_time <= d.ends
  JOIN accounts a ON a.login = t.login GROUP BY d.day
), booked AS (
  SELECT d.day, sum(t.profit)::DOUBLE AS amount
  FROM days d JOIN trades t ON t.cmd IN (6, 7) AND t.closing_time > d.starts - 7200
       AND t.modified_time > d.starts AND t.modified_time <= d.ends
  JOIN accounts a ON a.login = t.login
  WHERE t.note LIKE '%IAC%' OR t.note IN ('INT01', 'INT001', 'balance fixed')
     OR t.note LIKE '%balance from bonus%' OR t.note LIKE 'fee #%'
  GROUP BY d.day
)
SELECT d.day AS business_date, e.eur - s.eur AS open_change, coalesce(c.eur, 0) AS closed_pnl,
       coalesce(b.amount, 0) AS balance_pnl,
       0 - (e.eur - s.eur + coalesce(c.eur, 0) + coalesce(b.amount, 0)) AS broker_pnl_eur
FROM days d JOIN opened s ON s.at = d.starts JOIN opened e ON e.at = d.ends
LEFT JOIN closed c ON c.day = d.day LEFT JOIN booked b ON b.day = d.day
