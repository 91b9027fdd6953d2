-- uses: dated_movies
SELECT movie_id, title, release_date, original_language AS language, unnest(genres) AS genre,
       len(genres)::INT AS genre_count
FROM dated_movies
