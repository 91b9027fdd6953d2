-- uses: daily_returns, market_returns, major_releases
SELECT symbol, count(*) AS event_days, avg(daily_return - market_return) AS mean_excess,
       stddev_samp(daily_return - market_return) AS excess_stddev
FROM daily_returns JOIN market_returns USING (trade_date)
WHERE trade_date IN (SELECT min(trade_date)
                     FROM major_releases
                     JOIN market_returns ON trade_date BETWEEN release_date AND release_date + 7
                     GROUP BY row_id)
GROUP BY ALL
