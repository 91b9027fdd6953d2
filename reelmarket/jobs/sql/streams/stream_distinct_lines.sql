-- uses: typed_prices
SELECT DISTINCT line_id, symbol, date_text AS trade_date, close, exact_volume AS volume, received_at
FROM typed_prices
