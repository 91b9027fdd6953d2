-- uses: dim_movie, sector_levels
SELECT DISTINCT title AS movie_title, release_date, sector_name,
       level AS average_impact, level AS max_impact, level AS min_impact
FROM dim_movie JOIN sector_levels ON trade_date = release_date
