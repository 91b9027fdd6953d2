-- Price lines (load 1) and their updates (load 2), with null for every unusable value.
SELECT load_no, line_id, symbol, received_at, trade_date AS date_text,
       CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND trade_date >= '0001'
            THEN try_cast(trade_date AS DATE) END AS trade_date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       CASE WHEN isfinite(volume) THEN volume END AS exact_volume,
       try_cast(trunc(volume) AS BIGINT) AS volume
FROM (SELECT 1 AS load_no, * FROM price_rows
      UNION ALL BY NAME
      SELECT 2 AS load_no, * RENAME (update_id AS line_id) FROM price_updates)
