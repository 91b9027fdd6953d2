-- uses: sector_returns
SELECT a.sector_name AS sector_a, b.sector_name AS sector_b, count(*) AS shared_days,
       CASE WHEN count(*) >= 3
                 AND least(stddev_pop(a.sector_return), stddev_pop(b.sector_return)) > 1e-14
            THEN corr(a.sector_return, b.sector_return) END AS correlation
FROM sector_returns AS a JOIN sector_returns AS b USING (trade_date)
WHERE a.sector_name < b.sector_name
GROUP BY ALL
