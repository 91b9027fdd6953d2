-- Each symbol's change since its previous close.
-- uses: daily_closes
SELECT symbol, trade_date,
       close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM daily_closes
QUALIFY daily_return IS NOT NULL
