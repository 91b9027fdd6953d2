-- Each day's mean return over all symbols.
-- uses: daily_returns
SELECT trade_date, avg(daily_return) AS market_return FROM daily_returns GROUP BY ALL
