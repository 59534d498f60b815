SELECT h.currency, sum(h.open_pnl) AS open_pnl, sum(h.open_pnl) / any_value(lr.fx_to_eur) AS eod_open_pnl,
       count(*) AS row_count
FROM hist_daily_pnl h LEFT JOIN live_rates lr ON lr.currency = h.currency
WHERE h.effective_date = DATE '2024-02-29' GROUP BY h.currency
