-- uses: sector_levels
SELECT trade_date, sector_name, level AS average_close_price,
       stddev_samp(level - previous) OVER (PARTITION BY sector_name ORDER BY trade_date)
           AS volatility,
       volume, previous AS previous_close_price
FROM (SELECT *, lag(level) OVER (PARTITION BY sector_name ORDER BY trade_date) AS previous
      FROM sector_levels)
