-- uses: sector_levels
SELECT sector_name, grain, period, count(*) AS trading_days, avg(level) AS mean_level,
       min(level) AS min_level, max(level) AS max_level, sum(volume)::BIGINT AS volume
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
             unnest([strftime(trade_date, '%Y-%m'),
                     strftime(trade_date, '%Y-Q') || quarter(trade_date),
                     strftime(trade_date, '%Y'), 'all']) AS period
      FROM sector_levels)
GROUP BY ALL
