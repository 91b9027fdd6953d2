-- uses: dated_movies
SELECT lower(trim(title, ' ')) AS title_key, release_date, count(*) AS record_count,
       min(row_id) AS first_row_id, count(DISTINCT title) AS spellings,
       count(DISTINCT genre) AS genre_texts
FROM dated_movies
WHERE title IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
