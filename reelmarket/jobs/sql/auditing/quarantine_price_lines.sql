-- uses: typed_prices
SELECT line_id, symbol, date_text AS trade_date,
       concat_ws(',',
           CASE WHEN lines.trade_date IS NULL THEN 'bad_date' END,
           CASE WHEN NOT EXISTS (FROM symbol_meta WHERE symbol = lines.symbol)
                THEN 'unknown_symbol' END,
           CASE WHEN close IS NULL OR close <= 0 THEN 'bad_close' END,
           CASE WHEN high < low THEN 'bad_range' END,
           CASE WHEN exact_volume IS NULL OR exact_volume < 0 THEN 'bad_volume' END) AS reasons
FROM typed_prices AS lines
WHERE reasons <> ''
