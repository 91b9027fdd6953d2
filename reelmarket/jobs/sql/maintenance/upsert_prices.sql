-- uses: typed_lines
SELECT symbol, trade_date, open, high, low, close,
       first(adj_close) OVER (same_day ORDER BY load_no, line_id DESC) AS adj_close, volume,
       CASE WHEN load_no = 1 THEN 'base'
            WHEN min(load_no) OVER same_day = 1 THEN 'updated' ELSE 'inserted' END AS origin
FROM typed_lines
WHERE trade_date IS NOT NULL
WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY load_no DESC, line_id DESC) = 1
