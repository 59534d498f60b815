WITH acct AS (
  SELECT u.login, g.currency FROM users u JOIN account_groups g ON g.group_name = u.group_name
  WHERE g.currency IS NOT NULL
    AND translate(u.group_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%test%'
), led AS (
  SELECT login, currency, closing_time, CASE WHEN cmd IN (0, 1) THEN profit + commission + storage ELSE profit END AS amount,
         CASE WHEN cmd = 6 AND low LIKE '%balance fixed%' AND low NOT LIKE '%iac%' AND low NOT LIKE '%int0%' AND low NOT LIKE '%balance from bonus%'
              THEN profit END AS fixed
  FROM (SELECT *, translate(note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low FROM trades) JOIN acct USING (login)
  WHERE cmd IN (0, 1, 6, 7) AND closing_time > 0
), moves AS (
  SELECT login, currency, closing_time AS moment, coalesce(sum(amount), 0) AS amount FROM led GROUP BY login, currency, closing_time
), balances AS (
  SELECT login, currency, moment, sum(amount) OVER (PARTITION BY login ORDER BY moment) AS balance FROM moves
), starts AS (
  SELECT * FROM balances QUALIFY balance < 0 AND coalesce(lag(balance) OVER (PARTITION BY login ORDER BY moment), 0) >= 0
), spells AS (
  SELECT s.login, s.currency, s.moment AS negative_from,
         (SELECT min(b.moment) FROM balances b WHERE b.login = s.login AND b.moment > s.moment AND b.balance >= 0) AS negative_until
  FROM starts s
)
SELECT login, currency, negative_from, negative_until,
       (SELECT min(balance) FROM balances b WHERE b.login = s.login AND b.moment >= negative_from AND b.moment < coalesce(negative_until, 9e15))::DOUBLE AS lowest_balance,
       coalesce((SELECT sum(fixed) FROM led l WHERE l.login = s.login AND l.closing_time > negative_from
                 AND l.closing_time <= coalesce(negative_until, 9e15)), 0)::DOUBLE AS balance_fixed
FROM spells s
