-- uses: typed_lines
SELECT if(load_no = 1, line_id, NULL) AS line_id, symbol, date_text AS trade_date,
       open, high, low, close, adj_close, exact_volume AS volume, received_at,
       if(load_no = 2, line_id, NULL) AS update_id
FROM typed_lines
