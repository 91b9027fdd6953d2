-- uses: dim_movie
SELECT title, release_date FROM dim_movie ORDER BY release_date DESC, title NULLS LAST LIMIT 10
