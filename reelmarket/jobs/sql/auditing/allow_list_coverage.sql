-- uses: typed_prices
SELECT known AS symbol,
       (SELECT min(sector_name) FROM sector_map WHERE symbol = known) AS sector_name,
       EXISTS (FROM watch_list WHERE symbol = known) AS watched,
       EXISTS (FROM symbol_meta WHERE symbol = known) AS listed,
       (SELECT count(*) FROM price_rows WHERE symbol = known) AS price_count,
       (SELECT max(trade_date) FROM typed_prices WHERE symbol = known) AS last_trade_date
FROM (SELECT symbol AS known FROM sector_map UNION SELECT symbol FROM watch_list
      UNION SELECT symbol FROM symbol_meta UNION SELECT symbol FROM price_rows)
WHERE known IS NOT NULL
