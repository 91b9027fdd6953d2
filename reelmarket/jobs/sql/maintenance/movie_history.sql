-- uses: typed_movies
WITH states AS (
    SELECT DISTINCT load_no, row_id, received_at, title, release_date, popularity, vote_count,
           vote_average, original_language, genre,
           min([load_no, row_id]) OVER same_movie AS first_seen
    FROM typed_movies
    WINDOW same_movie AS (PARTITION BY title, release_date)
    QUALIFY load_no = 2 OR row_id = max(row_id) OVER (PARTITION BY title, release_date, load_no)
), changes AS (
    SELECT * FROM (
        SELECT *, row(popularity, vote_count, vote_average, original_language, genre) AS figures
        FROM states)
    QUALIFY figures IS DISTINCT FROM
            lag(figures) OVER (PARTITION BY first_seen ORDER BY load_no, row_id)
)
SELECT dense_rank() OVER (ORDER BY first_seen) AS movie_id,
       (row_number() OVER in_turn)::INT AS version, title, release_date, popularity, vote_count,
       vote_average, original_language, genre,
       CASE WHEN load_no = 2 THEN row_id END AS from_update_id,
       lead(row_id) OVER in_turn AS to_update_id, received_at AS valid_from,
       lead(received_at) OVER in_turn AS valid_to, lead(row_id) OVER in_turn IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY first_seen ORDER BY load_no, row_id)
