-- uses: stage_symbols
SELECT dense_rank() OVER (ORDER BY security_name NULLS LAST) AS company_id, symbol, security_name,
       dense_rank() OVER (ORDER BY sector_name) AS sector_id, sector_name, market_category
FROM stage_symbols
