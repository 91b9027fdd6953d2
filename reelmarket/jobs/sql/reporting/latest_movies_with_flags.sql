-- uses: stage_movies
SELECT row_id, title, release_date, COLUMNS('^genre_') FROM stage_movies
ORDER BY release_date DESC, title NULLS LAST, row_id
LIMIT 10
