-- uses: top_companies, companies_by_sector, latest_movies, movies_by_tag, sector_impact_by_movie
SELECT * FROM (
    SELECT 'top_companies', count(*), max(max_close_price), NULL::DATE FROM top_companies
    UNION ALL
    SELECT 'companies_by_sector', count(*), max(max_close_price), NULL FROM companies_by_sector
    UNION ALL
    SELECT 'latest_movies', count(*), NULL, max(release_date) FROM latest_movies
    UNION ALL
    SELECT 'movies_by_tag', count(*), NULL, max(release_date) FROM movies_by_tag
    UNION ALL
    SELECT 'sector_impact_by_movie', count(*), max(average_impact), max(release_date)
    FROM sector_impact_by_movie
) AS reports (report_name, total_rows, top_value, newest_release)
