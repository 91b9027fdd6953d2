-- uses: daily_closes
SELECT symbol, trade_date, close, lag(trade_date) OVER days AS previous_date,
       lag(close) OVER days AS previous_close,
       100 * (close / lag(close) OVER days - 1) AS price_change_percent
FROM daily_closes
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
