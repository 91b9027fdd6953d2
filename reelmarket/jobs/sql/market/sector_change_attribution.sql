-- uses: daily_closes
WITH members AS (
    SELECT sector_name, symbol, trade_date, close,
           dense_rank() OVER (PARTITION BY sector_name ORDER BY trade_date) AS day_no
    FROM daily_closes JOIN (SELECT DISTINCT * FROM sector_map) USING (symbol)
), changes AS (
    SELECT today.sector_name, today.trade_date, count(*) AS symbol_count,
           count(earlier.close) AS continuing_symbols,
           avg(today.close) - lag(avg(today.close)) OVER (
               PARTITION BY today.sector_name ORDER BY today.trade_date) AS level_change,
           coalesce(avg(today.close - earlier.close), 0) AS price_effect
    FROM members AS today
    LEFT JOIN members AS earlier
        ON earlier.symbol = today.symbol AND earlier.day_no = today.day_no - 1
    GROUP BY today.sector_name, today.trade_date
)
SELECT *, level_change - price_effect AS membership_effect
FROM changes
WHERE level_change IS NOT NULL
