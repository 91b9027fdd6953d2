-- uses: days_zero
SELECT genre, sector_name, count(*) AS movie_count, avg(sector_return) AS mean_return,
       stddev_samp(sector_return) AS return_stddev,
       sum(sector_return * popularity) FILTER (popularity > 0)
           / sum(popularity) FILTER (popularity > 0) AS weighted_return
FROM (SELECT * REPLACE (unnest(genres) AS genre) FROM days_zero)
GROUP BY ALL
