-- uses: typed_prices, stage_symbols
SELECT sector_name, trade_date, count(close) AS close_count,
       count(DISTINCT symbol) FILTER (close IS NOT NULL) AS symbol_count,
       min(close) AS min_close, max(close) AS max_close, stddev_samp(close) AS close_spread
FROM typed_prices JOIN stage_symbols USING (symbol)
WHERE trade_date IS NOT NULL
GROUP BY ALL
