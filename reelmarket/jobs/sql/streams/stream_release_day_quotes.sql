-- uses: typed_movies, typed_lines
SELECT DISTINCT row_id AS movie_update_id, line_id AS price_update_id, title, release_date,
       symbol, close
FROM typed_movies JOIN typed_lines ON trade_date = release_date
WHERE typed_movies.load_no = 2 AND typed_lines.load_no = 2
  AND symbol IN (SELECT symbol FROM watch_list)
