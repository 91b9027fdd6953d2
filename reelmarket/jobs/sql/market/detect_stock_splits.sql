-- uses: daily_closes
SELECT symbol, trade_date, lag(close) OVER days AS previous_close, close,
       lag(scale) OVER days / scale AS split_ratio,
       adj_close / lag(adj_close) OVER days - 1 AS adjusted_return
FROM (SELECT *, close / adj_close AS scale FROM daily_closes WHERE adj_close > 0)
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lag(scale, 2) OVER days IS NOT NULL AND lead(scale) OVER days IS NOT NULL
    AND (least(lag(scale, 2) OVER days, lag(scale) OVER days)
             / greatest(scale, lead(scale) OVER days) >= 1.2
         OR least(scale, lead(scale) OVER days)
             / greatest(lag(scale, 2) OVER days, lag(scale) OVER days) >= 1.2)
