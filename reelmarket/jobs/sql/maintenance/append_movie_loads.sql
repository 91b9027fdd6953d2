-- uses: typed_movies
SELECT load_no, row_id AS source_id, release_date, title, popularity, vote_average,
       original_language, genre
FROM typed_movies
