-- uses: stage_symbols, sector_levels
SELECT sector_name, symbol, security_name, max(level) AS max_close_price
FROM stage_symbols JOIN sector_levels USING (sector_name)
GROUP BY ALL
