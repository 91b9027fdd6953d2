-- uses: typed_movies
SELECT row_number() OVER (ORDER BY first_seen) AS movie_id, title, release_date, popularity,
       vote_count, vote_average, original_language, genre,
       CASE WHEN load_no = 1 THEN 'base'
            WHEN first_seen[1] = 1 THEN 'updated' ELSE 'inserted' END AS origin
FROM (SELECT *, min([load_no, row_id]) OVER same_movie AS first_seen
      FROM typed_movies
      WINDOW same_movie AS (PARTITION BY title, release_date)
      QUALIFY row_number() OVER (same_movie ORDER BY load_no DESC, row_id DESC) = 1)
