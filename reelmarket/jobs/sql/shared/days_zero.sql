-- Every movie with each sector's first return day within a week of its release.
-- uses: dated_movies, sector_returns
SELECT * FROM dated_movies
JOIN sector_returns ON trade_date BETWEEN release_date AND release_date + 7
QUALIFY row_number() OVER (PARTITION BY row_id, sector_name ORDER BY trade_date) = 1
