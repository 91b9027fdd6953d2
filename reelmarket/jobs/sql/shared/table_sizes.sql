-- The rows and columns of the eight warehouse tables.
-- uses: stage_movies, stage_prices, stage_symbols, dim_movie, dim_company_sector
-- uses: fact_sector_performance, fact_movie_impact, dim_time
SELECT * FROM (VALUES
    ('movies', (SELECT count(*) FROM stage_movies), 29),
    ('stocks', (SELECT count(*) FROM stage_prices), 9),
    ('symbols', (SELECT count(*) FROM stage_symbols), 13),
    ('dim_movie', (SELECT count(*) FROM dim_movie), 5),
    ('dim_company_sector', (SELECT count(*) FROM dim_company_sector), 6),
    ('fact_sector_performance', (SELECT count(*) FROM fact_sector_performance), 6),
    ('fact_movie_impact', (SELECT count(*) FROM fact_movie_impact), 5),
    ('dim_time', (SELECT count(*) FROM dim_time), 6)
) AS sizes (table_name, total_rows, column_count)
