WITH daily AS (
  SELECT *, count(*) OVER (PARTITION BY effective_date, regulator, ib_vs_retail, currency) AS versions
  FROM (SELECT *, count(*) AS copies FROM hist_daily_pnl GROUP BY ALL)
), account AS (
  SELECT *, count(*) OVER (PARTITION BY effective_date, login) AS versions
  FROM (SELECT *, count(*) AS copies FROM hist_account_pnl GROUP BY ALL)
), both_tables AS (
  SELECT 'hist_daily_pnl' AS table_name, effective_date, copies, versions FROM daily
  UNION ALL SELECT 'hist_account_pnl', effective_date, copies, versions FROM account
)
SELECT table_name, effective_date, sum(copies) AS stored_rows, sum(copies - 1) AS repeats_removed,
       count(*) FILTER (versions > 1) AS quarantined, count(*) FILTER (versions = 1) AS kept_rows
FROM both_tables GROUP BY ALL
