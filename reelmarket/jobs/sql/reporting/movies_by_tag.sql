-- uses: dim_movie
SELECT title, release_date FROM dim_movie
