-- uses: daily_closes
SELECT *, 100 * (close / previous_close - 1) AS price_change_percent,
       stddev_samp(close - previous_close) OVER (PARTITION BY symbol ORDER BY trade_date)
           AS volatility
FROM (SELECT symbol, trade_date, close,
             lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close
      FROM daily_closes)
