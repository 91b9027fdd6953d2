-- uses: daily_closes, stage_symbols
SELECT sector_name,
       row_number() OVER (PARTITION BY sector_name ORDER BY close DESC, symbol)::INT AS position,
       symbol, security_name, close AS peak_close, trade_date AS peak_date
FROM (SELECT DISTINCT ON (symbol) * FROM daily_closes ORDER BY close DESC, trade_date)
JOIN stage_symbols USING (symbol)
QUALIFY position <= 10
