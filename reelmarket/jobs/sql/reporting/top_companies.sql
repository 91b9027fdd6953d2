-- uses: companies_by_sector
SELECT symbol, security_name, sector_name, max_close_price FROM companies_by_sector
ORDER BY max_close_price DESC NULLS LAST, symbol
LIMIT 10
