-- uses: typed_prices
SELECT line_id, symbol AS stock_id, trade_date, open, high, low, close, adj_close, volume
FROM typed_prices
WHERE symbol IN (SELECT symbol FROM sector_map)
