-- uses: dated_movies
WITH memberships AS (
    SELECT DISTINCT movie_id, popularity, vote_average, g.genre, l.language, y.release_year
    FROM dated_movies,
         unnest(list_append(if(len(genres) = 0, ['(none)'], genres), '(all)')) AS g (genre),
         unnest([coalesce(original_language, '(none)'), '(all)']) AS l (language),
         unnest([left(release_date::VARCHAR, 4), '(all)']) AS y (release_year)
)
SELECT genre, language, release_year, count(*) AS movie_count,
       avg(popularity) AS mean_popularity, avg(vote_average) AS mean_vote
FROM memberships
GROUP BY ALL
