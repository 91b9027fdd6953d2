-- uses: typed_prices
SELECT arrival_date, count(*) AS total_rows, count(*) - count(trade_date) AS undated_rows,
       count(*) FILTER (arrival_date > trade_date) AS late_rows,
       max(arrival_date - trade_date)::INT AS max_delay_days
FROM (SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_date, trade_date
      FROM typed_prices)
GROUP BY arrival_date
