-- uses: sector_returns, daily_buzz
SELECT sector_name, lag_days, count(*) AS pair_count,
       CASE WHEN count(*) >= 3 AND least(stddev_pop(buzz), stddev_pop(sector_return)) > 1e-14
            THEN corr(buzz, sector_return) END AS correlation
FROM (SELECT sector_name, (later.day_no - days.day_no)::INT AS lag_days,
             coalesce(buzz, 0) AS buzz, later.sector_return
      FROM sector_returns AS days LEFT JOIN daily_buzz USING (trade_date)
      JOIN sector_returns AS later USING (sector_name))
WHERE lag_days BETWEEN 0 AND 5
GROUP BY ALL
