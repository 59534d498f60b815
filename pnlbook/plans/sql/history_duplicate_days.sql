SELECT 'hist_daily_pnl' AS table_name, effective_date, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hist_daily_pnl d WHERE d.effective_date = h.effective_date)) AS distinct_rows,
       count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM hist_daily_pnl d WHERE d.effective_date = h.effective_date)) AS repeated
FROM hist_daily_pnl h GROUP BY effective_date
UNION ALL
SELECT 'hist_account_pnl', effective_date, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hist_account_pnl d WHERE d.effective_date = h.effective_date)),
       count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM hist_account_pnl d WHERE d.effective_date = h.effective_date))
FROM hist_account_pnl h GROUP BY effective_date
