-- uses: stream_sector_performance, dim_company_sector
SELECT trade_date, sector_id, average_close_price, volatility, volume, previous_close_price
FROM stream_sector_performance
JOIN (SELECT DISTINCT sector_id, sector_name FROM dim_company_sector) USING (sector_name)
