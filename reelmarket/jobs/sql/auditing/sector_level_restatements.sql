-- uses: typed_prices, stage_symbols
SELECT sector_name, trade_date, count(*) FILTER (delay > 0) AS late_lines,
       max(delay)::INT AS settled_after_days, avg(close) FILTER (delay <= 0) AS first_level,
       avg(close) AS final_level,
       100 * (final_level / nullif(first_level, 0) - 1) AS restated_percent
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - trade_date AS delay
      FROM typed_prices)
JOIN stage_symbols USING (symbol)
WHERE close IS NOT NULL
GROUP BY sector_name, trade_date
HAVING late_lines > 0
