SELECT coalesce(new_symbol, original) AS symbol,
       count(*) FILTER (is_price) AS price_count,
       count(*) FILTER (NOT is_price) AS listing_count,
       count(*) FILTER (new_symbol <> original) AS renamed_count,
       count(DISTINCT original) AS source_symbols
FROM (SELECT symbol AS original, true AS is_price FROM price_rows
      UNION ALL SELECT symbol, false FROM symbol_meta)
LEFT JOIN symbol_aliases ON old_symbol = original
WHERE original IS NOT NULL
GROUP BY ALL
