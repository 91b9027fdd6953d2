-- uses: typed_lines, stage_symbols
SELECT trade_date, sector_name, level AS average_close_price,
       stddev_samp(level - previous) OVER (PARTITION BY sector_name ORDER BY trade_date)
           AS volatility,
       volume, previous AS previous_close_price
FROM (SELECT sector_name, trade_date, avg(close) AS level, sum(volume)::BIGINT AS volume,
             lag(avg(close)) OVER (PARTITION BY sector_name ORDER BY trade_date) AS previous
      FROM typed_lines JOIN stage_symbols USING (symbol)
      WHERE trade_date IS NOT NULL
      GROUP BY sector_name, trade_date)
