WITH v AS (SELECT ticket, login, cmd, symbol, volume, open_time, open_price, closing_time, close_price, profit, commission, storage, modified_time, note, count(*) AS copies FROM trades GROUP BY ticket, login, cmd, symbol, volume, open_time, open_price, closing_time, close_price, profit, commission, storage, modified_time, note)
SELECT ticket, count(*) AS versions, sum(copies) AS row_count, count(CASE WHEN closing_time = 0 THEN 1 END) AS open_versions,
       max(modified_time) AS latest_modified
FROM v GROUP BY ticket HAVING count(*) > 1
