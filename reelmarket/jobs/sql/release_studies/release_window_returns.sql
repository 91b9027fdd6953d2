-- uses: days_zero, sector_returns
SELECT row_id, sector_name, trade_date,
       CASE WHEN count(*) FILTER (distance < 0) = 5
            THEN product(growth) FILTER (distance < 0) - 1 END AS return_before,
       day_return,
       CASE WHEN count(*) FILTER (distance > 0) = 5
            THEN product(growth) FILTER (distance > 0) - 1 END AS return_after
FROM (SELECT row_id, sector_name, zero.trade_date, zero.sector_return AS day_return,
             near.day_no - zero.day_no AS distance, 1 + near.sector_return AS growth
      FROM days_zero AS zero JOIN sector_returns AS near USING (sector_name))
WHERE abs(distance) <= 5
GROUP BY ALL
