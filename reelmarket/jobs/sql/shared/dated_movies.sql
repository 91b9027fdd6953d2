-- The catalogue's dated records, numbered.
-- uses: typed_movies
SELECT row_number() OVER (ORDER BY row_id) AS movie_id, * FROM typed_movies WHERE load_no = 1
