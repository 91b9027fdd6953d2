-- uses: daily_returns
SELECT sector_name, trade_date, count(*) AS symbol_count, avg(volatility) AS mean_volatility,
       max(volatility) AS max_volatility
FROM (SELECT *, stddev_samp(daily_return) OVER recent AS volatility
      FROM daily_returns
      WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
      QUALIFY count(*) OVER recent = 20)
JOIN (SELECT DISTINCT * FROM sector_map) USING (symbol)
GROUP BY ALL
