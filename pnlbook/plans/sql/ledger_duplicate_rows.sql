SELECT ticket, login, cmd, closing_time, modified_time, count(*) AS copies
FROM trades GROUP BY ticket, login, cmd, symbol, volume, open_time, open_price, closing_time, close_price, profit, commission, storage, modified_time, note HAVING count(*) > 1
