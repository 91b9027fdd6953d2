-- uses: daily_returns
SELECT *, sqrt(list_reduce(
              list(daily_return * daily_return) OVER (PARTITION BY symbol ORDER BY trade_date),
              lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM daily_returns
