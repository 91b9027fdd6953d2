-- uses: dated_movies, dim_company_sector
SELECT movie_id, release_date, sector_id, popularity AS popularity_score, vote_average, symbol_count
FROM (SELECT *, unnest((SELECT list(DISTINCT sector_id) FROM dim_company_sector)) AS sector_id
      FROM dated_movies)
JOIN (SELECT sector_id, count(*) AS symbol_count FROM dim_company_sector GROUP BY ALL)
    USING (sector_id)
