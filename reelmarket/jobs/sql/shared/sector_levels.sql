-- Each sector's mean close and total volume per day.
-- uses: typed_prices, stage_symbols
SELECT sector_name, trade_date, avg(close) AS level, sum(volume)::BIGINT AS volume
FROM typed_prices JOIN stage_symbols USING (symbol)
WHERE trade_date IS NOT NULL
GROUP BY ALL
