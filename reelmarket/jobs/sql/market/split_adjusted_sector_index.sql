-- uses: typed_prices
WITH closes AS (
    SELECT * FROM typed_prices WHERE trade_date IS NOT NULL AND close > 0 AND adj_close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_id DESC) = 1
), moves AS (
    SELECT symbol, trade_date, close / lag(close) OVER days AS plain,
           adj_close / lag(adj_close) OVER days AS adjusted
    FROM closes WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
), sector_moves AS (
    SELECT sector_name, trade_date, count(*) AS symbol_count,
           count(*) FILTER (is_split) AS adjusted_count,
           avg(CASE WHEN is_split THEN adjusted ELSE plain END - 1) AS sector_return
    FROM (SELECT *, greatest(plain / adjusted, adjusted / plain) > 1.15 AS is_split FROM moves)
    JOIN (SELECT DISTINCT * FROM sector_map) USING (symbol)
    WHERE plain IS NOT NULL
    GROUP BY sector_name, trade_date
)
SELECT *, index_level / greatest(100, max(index_level) OVER (
              PARTITION BY sector_name ORDER BY trade_date)) - 1 AS drawdown
FROM (SELECT *, 100 * product(1 + sector_return) OVER (
                    PARTITION BY sector_name ORDER BY trade_date) AS index_level
      FROM sector_moves)
