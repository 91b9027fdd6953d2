-- uses: sector_levels, dated_movies
SELECT * REPLACE (coalesce(movie_count, 0) AS movie_count)
FROM (SELECT sector_name, year(trade_date)::INT AS year, month(trade_date)::INT AS month,
             count(*) AS trading_days, avg(level) AS mean_level, sum(volume)::BIGINT AS volume
      FROM sector_levels GROUP BY ALL)
LEFT JOIN (SELECT year(release_date)::INT AS year, month(release_date)::INT AS month,
                  count(*) AS movie_count, sum(popularity) AS total_popularity,
                  avg(vote_average) AS mean_vote
           FROM dated_movies GROUP BY ALL) USING (year, month)
