-- uses: typed_prices
SELECT symbol, count(*) AS total_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(close) AS close_sum
FROM typed_prices
WHERE symbol IN (SELECT symbol FROM watch_list)
GROUP BY ALL
