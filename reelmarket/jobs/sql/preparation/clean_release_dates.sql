SELECT * REPLACE (
           nullif(title, '') AS title,
           nullif(overview, '') AS overview,
           CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
           CASE WHEN isfinite(vote_average) THEN vote_average END AS vote_average,
           nullif(original_language, '') AS original_language,
           nullif(genre, '') AS genre,
           nullif(poster_url, '') AS poster_url)
FROM movie_rows
WHERE regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
