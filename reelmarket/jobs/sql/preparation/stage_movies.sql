-- uses: dated_movies
SELECT movie_id, row_id, release_date, title, overview, popularity, vote_count, vote_average,
       original_language, poster_url,
       list_contains(genres, 'Action')::INT AS genre_action,
       list_contains(genres, 'Adventure')::INT AS genre_adventure,
       list_contains(genres, 'Animation')::INT AS genre_animation,
       list_contains(genres, 'Comedy')::INT AS genre_comedy,
       list_contains(genres, 'Crime')::INT AS genre_crime,
       list_contains(genres, 'Documentary')::INT AS genre_documentary,
       list_contains(genres, 'Drama')::INT AS genre_drama,
       list_contains(genres, 'Family')::INT AS genre_family,
       list_contains(genres, 'Fantasy')::INT AS genre_fantasy,
       list_contains(genres, 'History')::INT AS genre_history,
       list_contains(genres, 'Horror')::INT AS genre_horror,
       list_contains(genres, 'Music')::INT AS genre_music,
       list_contains(genres, 'Mystery')::INT AS genre_mystery,
       list_contains(genres, 'Romance')::INT AS genre_romance,
       list_contains(genres, 'Science Fiction')::INT AS genre_science_fiction,
       list_contains(genres, 'Thriller')::INT AS genre_thriller,
       list_contains(genres, 'TV Movie')::INT AS genre_tv_movie,
       list_contains(genres, 'War')::INT AS genre_war,
       list_contains(genres, 'Western')::INT AS genre_western
FROM dated_movies
