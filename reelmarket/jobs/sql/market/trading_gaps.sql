-- uses: daily_closes
SELECT symbol, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*) AS missing_days
FROM (SELECT symbol, trade_date,
             lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_date
      FROM daily_closes)
JOIN (SELECT DISTINCT trade_date AS market_day FROM daily_closes)
    ON market_day > previous_date AND market_day < trade_date
GROUP BY symbol, trade_date
