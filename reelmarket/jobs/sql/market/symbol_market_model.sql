-- uses: daily_returns, market_returns
SELECT symbol, count(*) AS return_count,
       CASE WHEN stddev_pop(market_return) > 1e-14
            THEN regr_intercept(daily_return, market_return) END AS alpha,
       CASE WHEN stddev_pop(market_return) > 1e-14
            THEN regr_slope(daily_return, market_return) END AS beta,
       CASE WHEN least(stddev_pop(market_return), stddev_pop(daily_return)) > 1e-14
            THEN corr(daily_return, market_return) ** 2 END AS r_squared
FROM daily_returns JOIN market_returns USING (trade_date)
GROUP BY ALL
HAVING count(*) >= 30
