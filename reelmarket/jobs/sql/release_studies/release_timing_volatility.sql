-- uses: days_zero, sector_returns
SELECT sector_name, quarter(release_date)::INT AS quarter, dayname(release_date) AS weekday,
       count(*) AS movie_count, avg(earlier) AS volatility_before, avg(later) AS volatility_after
FROM (SELECT row_id, sector_name, release_date,
             stddev_samp(near.sector_return) FILTER (near.day_no < zero.day_no) AS earlier,
             stddev_samp(near.sector_return) FILTER (near.day_no >= zero.day_no) AS later
      FROM days_zero AS zero JOIN sector_returns AS near USING (sector_name)
      WHERE near.day_no - zero.day_no BETWEEN -5 AND 4
      GROUP BY ALL
      HAVING count(*) = 10)
GROUP BY ALL
