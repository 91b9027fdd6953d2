-- The logarithm of the popularity released on each day.
-- uses: dated_movies
SELECT release_date AS trade_date, ln(1 + sum(popularity)) AS buzz
FROM dated_movies WHERE popularity > 0 GROUP BY release_date
