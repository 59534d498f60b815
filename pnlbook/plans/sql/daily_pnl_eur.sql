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
c AS (
    SELECT regulator, ib_vs_retail, currency, round(sum(CASE WHEN cmd IN (0, 1) THEN net WHEN cmd = 7 THEN profit WHEN cmd = 6 AND bucket <> 'deposits' THEN profit ELSE 0 END), 2) AS c FROM led
    WHERE reportable AND cmd IN (0, 1, 6, 7) AND closing_time > 0 GROUP BY 1, 2, 3
),
o AS (
    SELECT regulator, ib_vs_retail, currency, round(sum(net), 2) AS o FROM led
    WHERE reportable AND cmd IN (0, 1) AND closing_time = 0 GROUP BY 1, 2, 3
),
snap AS (
    SELECT DATE '2024-03-01' AS effective_date, regulator, ib_vs_retail, currency,
           CAST(round(sum(closed_pnl)) AS DOUBLE) AS closed_pnl, CAST(round(sum(open_pnl)) AS DOUBLE) AS open_pnl
    FROM (SELECT regulator, ib_vs_retail, currency, c AS closed_pnl, 0 AS open_pnl FROM c
          UNION ALL SELECT regulator, ib_vs_retail, currency, 0, o FROM o) u
    GROUP BY 2, 3, 4
)
SELECT regulator, ib_vs_retail,
       CAST(round(CAST(coalesce(sum(closed_pnl / fr.fx_to_eur), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS closed_pnl_eur,
       CAST(round(CAST(coalesce(sum(open_pnl / fr.fx_to_eur), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS open_pnl_eur,
       count(CASE WHEN fr.fx_to_eur IS NULL THEN 1 END) AS unconverted_segments
FROM snap LEFT JOIN fx_rates fr ON fr.currency = snap.currency GROUP BY 1, 2
