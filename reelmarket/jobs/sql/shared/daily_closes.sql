-- The last usable line of each symbol and day.
-- uses: typed_prices
SELECT * FROM typed_prices
WHERE trade_date IS NOT NULL AND close > 0
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_id DESC) = 1
