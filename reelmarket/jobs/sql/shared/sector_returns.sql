-- Each day's mean return per sector, with the sector's days numbered.
-- uses: daily_returns
SELECT sector_name, trade_date, count(*) AS symbol_count, avg(daily_return) AS sector_return,
       row_number() OVER (PARTITION BY sector_name ORDER BY trade_date) AS day_no
FROM daily_returns JOIN (SELECT DISTINCT * FROM sector_map) USING (symbol)
GROUP BY sector_name, trade_date
