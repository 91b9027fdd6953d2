-- uses: daily_closes
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS trading_days,
       first(open ORDER BY trade_date) FILTER (open > 0) AS open,
       max(high) FILTER (high > 0) AS high,
       min(low) FILTER (low > 0) AS low,
       last(close ORDER BY trade_date) AS close,
       (sum(volume) FILTER (exact_volume >= 0))::BIGINT AS volume
FROM daily_closes
GROUP BY ALL
