-- uses: daily_returns, sector_returns
SELECT DISTINCT ON (symbol) symbol, sector_name, count(*) AS shared_days,
       corr(daily_return, sector_return) AS correlation
FROM daily_returns JOIN sector_returns USING (trade_date)
WHERE symbol NOT IN (SELECT symbol FROM sector_map)
GROUP BY symbol, sector_name
HAVING count(*) >= 30 AND least(stddev_pop(daily_return), stddev_pop(sector_return)) > 1e-14
ORDER BY round(correlation, 12) DESC, sector_name
