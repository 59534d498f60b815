WITH states AS (
  SELECT h.effective_date, c.ticket, c.login, c.cmd, c.closing_time, c.profit + c.commission + c.storage AS net,
         row_number() OVER (PARTITION BY h.effective_date, c.ticket ORDER BY c.valid_from DESC, c.change_id DESC) AS age
  FROM (SELECT DISTINCT effective_date FROM hist_account_pnl) h
  JOIN trade_changes c ON c.valid_from <= epoch(h.effective_date::TIMESTAMP) + 75540
), ledger AS (
  SELECT effective_date, login, sum(net)::DOUBLE AS net
  FROM states WHERE age = 1 AND cmd IN (0, 1) AND closing_time = 0 GROUP BY ALL
)
SELECT h.effective_date, h.login, h.open_trade_totals AS stored_open, coalesce(l.net, 0) AS ledger_open,
       coalesce(h.open_trade_totals, 0) - coalesce(l.net, 0) AS drift
FROM hist_account_pnl h LEFT JOIN ledger l ON l.effective_date = h.effective_date AND l.login = h.login
WHERE abs(coalesce(h.open_trade_totals, 0) - coalesce(l.net, 0)) > 0.005
