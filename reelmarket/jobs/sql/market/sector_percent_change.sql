-- uses: stream_sector_performance
SELECT sector_name, trade_date, average_close_price,
       100 * (average_close_price / nullif(previous_close_price, 0) - 1) AS price_change_percent
FROM stream_sector_performance
