-- uses: sector_returns
SELECT *, index_level / greatest(100, max(index_level) OVER (
              PARTITION BY sector_name ORDER BY trade_date)) - 1 AS drawdown
FROM (SELECT sector_name, trade_date, symbol_count, sector_return,
             100 * product(1 + sector_return) OVER (PARTITION BY sector_name ORDER BY trade_date)
                 AS index_level
      FROM sector_returns)
