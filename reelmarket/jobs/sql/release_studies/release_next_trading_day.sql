-- uses: dated_movies, sector_levels
SELECT row_id, sector_name, release_date, trade_date,
       (trade_date - release_date)::INT AS days_waited, level AS average_close_price
FROM dated_movies JOIN sector_levels ON trade_date BETWEEN release_date AND release_date + 7
WHERE level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id, sector_name ORDER BY trade_date) = 1
