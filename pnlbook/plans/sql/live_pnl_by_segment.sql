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
seg AS (
    SELECT regulator, ib_vs_retail, led.currency,
           sum(CASE WHEN cmd IN (0, 1) AND closing_time > 1709258400 THEN CAST(net AS DOUBLE) / lr.fx_to_eur END) AS k,
           count(CASE WHEN cmd IN (0, 1) AND closing_time > 1709258400 THEN 1 END) AS nk,
           CAST(sum(CASE WHEN cmd IN (6, 7) AND closing_time > 1709251200 AND modified_time > 1709258400 AND live_match THEN profit END) AS DOUBLE) AS b,
           count(CASE WHEN cmd IN (6, 7) AND closing_time > 1709251200 AND modified_time > 1709258400 AND live_match THEN 1 END) AS nb,
           sum(CASE WHEN cmd IN (0, 1) AND closing_time = 0 THEN CAST(net AS DOUBLE) / lr.fx_to_eur END) AS o,
           count(CASE WHEN cmd IN (0, 1) AND closing_time = 0 THEN 1 END) AS no
    FROM led LEFT JOIN live_rates lr ON lr.currency = led.currency WHERE reportable GROUP BY 1, 2, 3
),
eod AS (
    SELECT h.regulator, h.ib_vs_retail, h.currency, sum(h.open_pnl / lr.fx_to_eur) AS e
    FROM hist_daily_pnl h LEFT JOIN live_rates lr ON lr.currency = h.currency
    WHERE h.effective_date = DATE '2024-02-29' GROUP BY 1, 2, 3
),
j AS (
    SELECT coalesce(seg.regulator, eod.regulator) AS regulator, coalesce(seg.ib_vs_retail, eod.ib_vs_retail) AS ib_vs_retail,
           coalesce(seg.currency, eod.currency) AS currency,
           coalesce(k, 0) AS k, coalesce(b, 0) AS b, coalesce(o, 0) AS o, coalesce(e, 0) AS e,
           coalesce(nk, 0) + coalesce(nb, 0) + coalesce(no, 0) AS n, eod.regulator IS NOT NULL AS has_e
    FROM seg FULL OUTER JOIN eod ON seg.regulator = eod.regulator AND seg.ib_vs_retail = eod.ib_vs_retail
                                AND seg.currency = eod.currency
)
SELECT regulator, ib_vs_retail, currency, k AS closed_today_pnl, b AS balance_transactions_pnl, o AS open_pnl_eur,
       e AS eod_open_pnl, 0 - (o - e + k + b) AS live_pnl_eur
FROM j WHERE n > 0 OR has_e
