WITH acct AS (
    SELECT u.login, g.currency, CASE WHEN substr(u.group_name, 1, 2) = 'SI' THEN 'SI' ELSE 'CY' END AS regulator,
           CASE WHEN u.agent_account > 0 THEN 'IB' ELSE 'RETAIL' END AS ib_vs_retail
    FROM users u JOIN account_groups g ON g.group_name = u.group_name
    WHERE translate(u.group_name, 'TES', 'tes') NOT LIKE '%test%' AND g.currency IS NOT NULL
), nights AS (
    SELECT DISTINCT effective_date, epoch(effective_date)::BIGINT + 76200 AS taken FROM hist_daily_pnl
), late AS (
    SELECT n.effective_date, a.regulator, a.ib_vs_retail, a.currency, count(*) AS late_entries, sum(t.profit) AS late_pnl
    FROM nights n JOIN trades t ON t.closing_time > 0 AND t.closing_time <= n.taken AND t.modified_time > n.taken
    JOIN acct a ON a.login = t.login
    WHERE t.cmd = 7 OR t.cmd = 6 AND (
        t.note ILIKE '%iac%' OR t.note ILIKE '%int0%' OR t.note ILIKE '%balance from bonus%'
        OR t.note ILIKE '%balance fixed%' OR t.note ILIKE '%fee #%')
    GROUP BY ALL
), stored AS (
    SELECT effective_date, regulator, ib_vs_retail, currency, count(*) AS versions, max(closed_pnl) AS closed_pnl
    FROM (SELECT DISTINCT * FROM hist_daily_pnl) GROUP BY ALL
)
SELECT l.effective_date, l.regulator, l.ib_vs_retail, l.currency, l.late_entries, l.late_pnl::DOUBLE AS late_pnl,
       CASE WHEN s.versions = 1 THEN s.closed_pnl END AS stored_closed_pnl,
       CASE WHEN coalesce(s.versions, 1) = 1
            THEN round(coalesce(s.closed_pnl, 0)::DECIMAL(24, 4) + l.late_pnl, 0)::DOUBLE END AS restated_closed_pnl
FROM late l LEFT JOIN stored s USING (effective_date, regulator, ib_vs_retail, currency)
