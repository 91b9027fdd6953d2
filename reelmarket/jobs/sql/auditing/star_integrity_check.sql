-- uses: stage_movies, stage_prices, dim_movie, dim_time, dim_company_sector
-- uses: fact_sector_performance
SELECT check_name, rows_checked, rows_checked - rows_matched AS rows_failed FROM (
    SELECT 'movie_in_dimension', count(*),
           count(*) FILTER (movie_id IN (SELECT movie_id FROM dim_movie))
    FROM stage_movies
    UNION ALL
    SELECT 'release_in_calendar', count(*),
           count(*) FILTER (release_date IN (SELECT date FROM dim_time))
    FROM dim_movie
    UNION ALL
    SELECT 'release_has_prices', count(*),
           count(*) FILTER (release_date IN (SELECT trade_date FROM fact_sector_performance))
    FROM dim_movie
    UNION ALL
    SELECT 'price_in_calendar', count(*),
           count(*) FILTER (trade_date IN (SELECT date FROM dim_time))
    FROM stage_prices
    UNION ALL
    SELECT 'price_has_company', count(*),
           count(*) FILTER (stock_id IN (SELECT symbol FROM dim_company_sector))
    FROM stage_prices
    UNION ALL
    SELECT 'company_has_prices', count(*),
           count(*) FILTER (symbol IN (SELECT stock_id FROM stage_prices))
    FROM dim_company_sector
) AS checks (check_name, rows_checked, rows_matched)
