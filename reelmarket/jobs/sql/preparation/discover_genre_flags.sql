-- uses: dated_movies, dim_movie_all_genres
SELECT genre, row_number() OVER (ORDER BY genre)::INT AS position, count(*) AS ones,
       (SELECT count(*) FROM dated_movies) - count(*) AS zeros
FROM dim_movie_all_genres
GROUP BY genre
