SELECT 'hist_daily_pnl' AS table_name, CAST(d AS DATE) AS effective_date
FROM (SELECT min(effective_date) AS lo FROM hist_daily_pnl) s,
     generate_series(CAST(s.lo AS TIMESTAMP), TIMESTAMP '2024-02-29', INTERVAL 1 DAY) g(d)
WHERE s.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT effective_date FROM hist_daily_pnl)
UNION ALL
SELECT 'hist_account_pnl' AS table_name, CAST(d AS DATE) AS effective_date
FROM (SELECT min(effective_date) AS lo FROM hist_account_pnl) s,
     generate_series(CAST(s.lo AS TIMESTAMP), TIMESTAMP '2024-02-29', INTERVAL 1 DAY) g(d)
WHERE s.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT effective_date FROM hist_account_pnl)
