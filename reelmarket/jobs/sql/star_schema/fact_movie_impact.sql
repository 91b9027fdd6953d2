-- uses: dated_movies, dim_company_sector
SELECT movie_id, release_date,
       unnest((SELECT list(sector_id) FROM dim_company_sector
               WHERE symbol IN (SELECT symbol FROM watch_list))) AS sector_id,
       popularity AS popularity_score, vote_average
FROM dated_movies
