-- Of states logged for one second the last logged one counts; a state like the one before it begins nothing new.
WITH last_logged AS (
  SELECT * FROM trade_changes
  QUALIFY row_number() OVER (PARTITION BY ticket, valid_from ORDER BY change_id DESC) = 1
), compared AS (
  SELECT *, lag(valid_from) OVER w IS NULL
            OR lag(login) OVER w IS DISTINCT FROM login OR lag(cmd) OVER w IS DISTINCT FROM cmd
            OR lag(symbol) OVER w IS DISTINCT FROM symbol OR lag(closing_time) OVER w IS DISTINCT FROM closing_time
            OR lag(profit) OVER w IS DISTINCT FROM profit OR lag(commission) OVER w IS DISTINCT FROM commission
            OR lag(storage) OVER w IS DISTINCT FROM storage AS starts
  FROM last_logged WINDOW w AS (PARTITION BY ticket ORDER BY valid_from)
)
SELECT ticket, valid_from, lead(valid_from) OVER (PARTITION BY ticket ORDER BY valid_from) AS valid_to,
       login, cmd, symbol, closing_time, profit, commission, storage
FROM compared WHERE starts
