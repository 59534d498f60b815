SELECT h.effective_date, sum(h.closed_pnl / lr.fx_to_eur) AS closed_pnl_eur, sum(h.open_pnl / lr.fx_to_eur) AS open_pnl_eur,
       count(*) AS row_count
FROM hist_daily_pnl h LEFT JOIN live_rates lr ON lr.currency = h.currency GROUP BY h.effective_date
