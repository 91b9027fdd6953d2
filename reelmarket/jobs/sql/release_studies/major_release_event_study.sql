-- uses: major_days_zero, sector_returns
SELECT *, sum(mean_abnormal_return) OVER (PARTITION BY sector_name ORDER BY day_offset)
              AS cumulative_abnormal_return
FROM (SELECT sector_name, (near.day_no - zero.day_no)::INT AS day_offset, count(*) AS release_count,
             avg(near.sector_return) AS mean_return,
             avg(near.sector_return - all_sectors) AS mean_abnormal_return
      FROM major_days_zero AS zero
      JOIN (SELECT *, avg(sector_return) OVER (PARTITION BY trade_date) AS all_sectors
            FROM sector_returns) AS near USING (sector_name)
      WHERE abs(near.day_no - zero.day_no) <= 5
      GROUP BY ALL)
