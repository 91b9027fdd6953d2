-- uses: typed_movies, sector_levels
SELECT DISTINCT title AS movie_title, release_date, sector_name, level AS average_impact
FROM typed_movies JOIN sector_levels ON trade_date = release_date
WHERE load_no = 2 AND list_has_any(genres, ['Action', 'Adventure', 'Comedy', 'Drama'])
