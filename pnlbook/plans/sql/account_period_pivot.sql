-- Accounts with their group currency and segment labels, and the ledger joined to them.
WITH acct AS (
    SELECT u.login, u.group_name, u.agent_account, u.player_id, g.currency,
           coalesce(u.group_name IS NOT NULL
                    AND translate(u.group_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%test%'
                    AND g.currency IS NOT NULL, false) AS reportable,
           CASE WHEN substr(u.group_name, 1, 2) = 'SI' THEN 'SI' ELSE 'CY' END AS regulator,
           CASE WHEN u.agent_account > 0 THEN 'IB' ELSE 'RETAIL' END AS ib_vs_retail
    FROM users u LEFT JOIN account_groups g ON g.group_name = u.group_name
),
led AS (
    SELECT t.ticket, t.login, t.cmd, t.symbol, t.volume, t.open_time, t.closing_time, t.modified_time, t.profit,
           t.commission, t.storage, t.note,
           a.group_name, a.currency, a.player_id, a.agent_account,
           coalesce(a.reportable, false) AS reportable,
           coalesce(a.regulator, 'CY') AS regulator,
           coalesce(a.ib_vs_retail, 'RETAIL') AS ib_vs_retail,
           t.profit + t.commission + t.storage AS net,
           CASE WHEN t.cmd = 7 THEN 'bonus' WHEN t.cmd = 6 THEN CASE
                WHEN translate(t.note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%iac%' THEN 'inactivity_fee'
                WHEN translate(t.note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%int0%' THEN 'interest'
                WHEN translate(t.note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%balance from bonus%' THEN 'balance_from_bonus'
                WHEN translate(t.note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%balance fixed%' THEN 'balance_fixed'
                WHEN translate(t.note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%fee #%' THEN 'brokeree_fee'
                ELSE 'deposits' END END AS bucket,
           coalesce(t.note LIKE '%IAC%' OR t.note = 'INT01' OR t.note = 'INT001'
                    OR t.note LIKE '%balance from bonus%' OR t.note = 'balance fixed'
                    OR t.note LIKE 'fee #%', false) AS live_match
    FROM trades t LEFT JOIN acct a ON a.login = t.login
),
ap AS (
    SELECT player_id, login, regulator, ib_vs_retail, currency,
           coalesce(sum(CASE WHEN cmd = 6 AND bucket = 'deposits' THEN profit END), 0) AS deposits,
           coalesce(sum(CASE WHEN cmd = 6 AND bucket = 'balance_from_bonus' THEN profit END), 0) AS balance_from_bonus,
           coalesce(sum(CASE WHEN cmd = 7 THEN profit END), 0) AS bonus,
           coalesce(sum(CASE WHEN cmd = 6 AND bucket = 'balance_fixed' THEN profit END), 0) AS balance_fixed,
           coalesce(sum(CASE WHEN cmd = 6 AND bucket = 'inactivity_fee' THEN profit END), 0) AS inactivity_fee,
           coalesce(sum(CASE WHEN cmd = 6 AND bucket = 'interest' THEN profit END), 0) AS interest,
           coalesce(sum(CASE WHEN cmd = 6 AND bucket = 'brokeree_fee' THEN profit END), 0) AS brokeree_fee,
           coalesce(sum(CASE WHEN cmd IN (0, 1) AND closing_time = 0 THEN net END), 0) AS open_trade_totals,
           coalesce(sum(CASE WHEN cmd IN (0, 1) AND closing_time > 0 THEN net END), 0) AS close_trade_totals
    FROM led WHERE reportable AND cmd IN (0, 1, 6, 7)
    GROUP BY player_id, login, regulator, ib_vs_retail, currency
),
ape AS (
    SELECT *, deposits + balance_from_bonus + bonus + balance_fixed + inactivity_fee + interest
              + brokeree_fee + open_trade_totals + close_trade_totals AS equity
    FROM ap
),
live AS (
    SELECT ape.login,
           round(CAST(sum(CAST(equity - deposits AS DOUBLE) / fr.fx_to_eur) AS DECIMAL(38,10)), 2) AS pnl_change,
           round(CAST(sum(CAST(equity AS DOUBLE) / fr.fx_to_eur) AS DECIMAL(38,10)), 2) AS equity_eur
    FROM ape LEFT JOIN account_mappings am ON am.login = ape.login
             LEFT JOIN fx_rates fr ON fr.currency = am.currency
    WHERE abs(equity - deposits) > 0.1
    GROUP BY ape.login
),
base AS (
    SELECT CAST(date_diff('day', h.effective_date, DATE '2024-03-01') AS INTEGER) AS days, h.login,
           round(CAST(sum((h.equity - h.deposits) / fr.fx_to_eur) AS DECIMAL(38,10)), 2) AS pnl_change
    FROM hist_account_pnl h LEFT JOIN account_mappings am ON am.login = h.login
                            LEFT JOIN fx_rates fr ON fr.currency = am.currency
    WHERE h.effective_date IN (DATE '2024-02-29', DATE '2024-02-23', DATE '2024-02-15', DATE '2024-01-31')
    GROUP BY 1, 2
),
periods AS (
    SELECT l.login, l.pnl_change - b.pnl_change AS pnl_change, l.equity_eur,
           CASE b.days WHEN 1 THEN 'DAILY' WHEN 7 THEN 'WEEKLY' WHEN 15 THEN 'BIWEEKLY' ELSE 'MONTHLY' END AS effective_period
    FROM live l JOIN base b ON b.login = l.login
),
refresh AS (
    SELECT login, CAST(pnl_change AS DOUBLE) AS pnl_change, CAST(equity_eur AS DOUBLE) AS equity_eur,
           'LIVE' AS effective_period FROM live
    UNION ALL
    SELECT login, CAST(pnl_change AS DOUBLE), CAST(equity_eur AS DOUBLE), effective_period FROM periods
)
SELECT login,
       max(CASE WHEN effective_period = 'LIVE' THEN equity_eur END) AS equity_eur,
       max(CASE WHEN effective_period = 'LIVE' THEN pnl_change END) AS live_change,
       max(CASE WHEN effective_period = 'DAILY' THEN pnl_change END) AS daily_change,
       max(CASE WHEN effective_period = 'WEEKLY' THEN pnl_change END) AS weekly_change,
       max(CASE WHEN effective_period = 'BIWEEKLY' THEN pnl_change END) AS biweekly_change,
       max(CASE WHEN effective_period = 'MONTHLY' THEN pnl_change END) AS monthly_change
FROM refresh GROUP BY login HAVING count(CASE WHEN effective_period = 'LIVE' THEN 1 END) > 0
