-- uses: typed_prices
SELECT line_id, prices.symbol AS stock_id, date_text AS trade_date, close,
       listing.symbol AS listed_symbol, security_name, listing_exchange
FROM typed_prices AS prices
JOIN symbol_meta AS listing ON listing.exchange_symbol = prices.symbol
