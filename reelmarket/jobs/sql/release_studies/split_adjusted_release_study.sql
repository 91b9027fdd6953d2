-- uses: dated_movies, split_adjusted_sector_index
WITH days AS (
    SELECT sector_name, trade_date, sector_return,
           row_number() OVER (PARTITION BY sector_name ORDER BY trade_date) AS day_no
    FROM split_adjusted_sector_index
), zero AS (
    SELECT * FROM dated_movies JOIN days ON trade_date BETWEEN release_date AND release_date + 7
    QUALIFY row_number() OVER (PARTITION BY row_id, sector_name ORDER BY trade_date) = 1
)
SELECT row_id, sector_name, trade_date,
       CASE WHEN count(*) FILTER (distance < 0) = 5
            THEN product(growth) FILTER (distance < 0) - 1 END AS return_before,
       day_return,
       CASE WHEN count(*) FILTER (distance > 0) = 5
            THEN product(growth) FILTER (distance > 0) - 1 END AS return_after
FROM (SELECT row_id, sector_name, zero.trade_date, zero.sector_return AS day_return,
             near.day_no - zero.day_no AS distance, 1 + near.sector_return AS growth
      FROM zero JOIN days AS near USING (sector_name))
WHERE abs(distance) <= 5
GROUP BY ALL
