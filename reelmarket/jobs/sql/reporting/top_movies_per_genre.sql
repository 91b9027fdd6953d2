-- uses: dated_movies
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, row_id)::INT AS position,
       row_id, title, release_date, popularity
FROM (SELECT DISTINCT ON (genre, title, release_date) *
      FROM (SELECT * REPLACE (unnest(genres) AS genre) FROM dated_movies)
      WHERE popularity IS NOT NULL
      ORDER BY popularity DESC, row_id)
QUALIFY position <= 10
