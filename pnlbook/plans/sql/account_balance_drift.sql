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
day AS (
    SELECT login, DATE '1970-01-01' + CAST(floor(closing_time / 86400) AS INTEGER) AS d,
           sum(CASE WHEN cmd IN (0, 1) THEN net ELSE profit END) AS amount
    FROM led WHERE reportable AND cmd IN (0, 1, 6, 7) AND closing_time > 0 GROUP BY 1, 2
),
h AS (
    SELECT effective_date, login,
           coalesce(deposits, 0) + coalesce(balance_from_bonus, 0) + coalesce(bonus, 0) + coalesce(balance_fixed, 0)
           + coalesce(inactivity_fee, 0) + coalesce(interest, 0) + coalesce(brokeree_fee, 0)
           + coalesce(close_trade_totals, 0) AS stored_balance
    FROM hist_account_pnl
),
x AS (
    SELECT h.effective_date, h.login, h.stored_balance,
           coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM day WHERE day.login = h.login AND day.d <= h.effective_date), 0.0)
           AS ledger_balance
    FROM h
)
SELECT effective_date, login, stored_balance, ledger_balance, stored_balance - ledger_balance AS difference
FROM x WHERE abs(stored_balance - ledger_balance) > 0.01
