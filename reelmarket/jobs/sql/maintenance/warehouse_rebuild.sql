-- uses: table_sizes, typed_movies, typed_lines, stage_symbols, dim_company_sector
WITH grown_movies AS (
    SELECT row_number() OVER (ORDER BY load_no, row_id) AS movie_id, * FROM typed_movies
), grown_stocks AS (
    SELECT * FROM typed_lines
    WHERE symbol IN (SELECT symbol FROM sector_map) AND trade_date IS NOT NULL
), summed AS (
    SELECT 'dim_movie' AS table_name, movie_id::DOUBLE AS summand
    FROM (SELECT movie_id, unnest(genres) AS piece FROM grown_movies)
    WHERE piece IN ('Action', 'Adventure', 'Comedy', 'Drama')
    UNION ALL
    SELECT 'dim_company_sector', company_id FROM dim_company_sector
    UNION ALL
    SELECT 'fact_sector_performance', avg(close)
    FROM grown_stocks JOIN stage_symbols USING (symbol) GROUP BY sector_name, trade_date
    UNION ALL
    SELECT 'fact_movie_impact', movie_id
    FROM (SELECT movie_id, unnest((SELECT list(symbol) FROM stage_symbols
                                   WHERE symbol IN (SELECT symbol FROM watch_list)))
          FROM grown_movies)
    UNION ALL
    SELECT 'dim_time', day(unnest(generate_series((SELECT min(release_date) FROM grown_movies),
                                                  (SELECT max(trade_date) FROM grown_stocks),
                                                  INTERVAL 1 DAY)))
)
SELECT table_name, total_rows AS rows_before, count(summed.table_name) AS rows_after,
       sum(summand) AS check_sum
FROM table_sizes LEFT JOIN summed USING (table_name)
WHERE table_name NOT IN ('movies', 'stocks', 'symbols')
GROUP BY ALL
