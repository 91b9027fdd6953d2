-- uses: dim_movie_all_genres
SELECT * EXCLUDE (genre_count) FROM dim_movie_all_genres
WHERE genre IN ('Action', 'Adventure', 'Comedy', 'Drama')
