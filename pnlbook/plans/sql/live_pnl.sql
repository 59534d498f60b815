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
k AS (
    SELECT sum(CAST(net AS DOUBLE) / lr.fx_to_eur) AS v FROM led LEFT JOIN live_rates lr ON lr.currency = led.currency
    WHERE reportable AND cmd IN (0, 1) AND closing_time > 1709258400
),
b AS (
    SELECT CAST(sum(profit) AS DOUBLE) AS v FROM led
    WHERE reportable AND cmd IN (6, 7) AND closing_time > 1709251200 AND modified_time > 1709258400 AND live_match
),
o AS (
    SELECT sum(CAST(net AS DOUBLE) / lr.fx_to_eur) AS v FROM led LEFT JOIN live_rates lr ON lr.currency = led.currency
    WHERE reportable AND cmd IN (0, 1) AND closing_time = 0
),
e AS (
    SELECT sum(h.open_pnl / lr.fx_to_eur) AS v FROM hist_daily_pnl h LEFT JOIN live_rates lr ON lr.currency = h.currency
    WHERE h.effective_date = DATE '2024-02-29'
),
parts AS (
    SELECT coalesce((SELECT v FROM k), 0) AS closed_today_pnl, coalesce((SELECT v FROM b), 0) AS balance_transactions_pnl,
           coalesce((SELECT v FROM o), 0) AS open_pnl_eur, coalesce((SELECT v FROM e), 0) AS eod_open_pnl
)
SELECT 0 - (open_pnl_eur - eod_open_pnl + closed_today_pnl + balance_transactions_pnl) AS live_pnl_eur FROM parts
