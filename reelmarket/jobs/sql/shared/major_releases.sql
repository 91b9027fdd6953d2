-- Each month's most popular movie.
-- uses: dated_movies
SELECT * FROM dated_movies
WHERE popularity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year(release_date), month(release_date) ORDER BY popularity DESC, row_id) = 1
