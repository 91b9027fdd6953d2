-- uses: typed_prices
SELECT symbol, trade_date, count(*) AS row_count, count(DISTINCT line_id) AS line_count,
       count(DISTINCT close) AS distinct_closes, first(close ORDER BY line_id) AS first_close,
       last(close ORDER BY line_id) AS last_close, max(received_at) AS last_received_at
FROM typed_prices
WHERE trade_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
