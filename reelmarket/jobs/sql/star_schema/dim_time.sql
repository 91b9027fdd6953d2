-- uses: dated_movies, stage_prices
SELECT moment::DATE AS date, year(moment)::INT AS year, month(moment)::INT AS month,
       day(moment)::INT AS day, quarter(moment)::INT AS quarter, dayname(moment) AS weekday
FROM (SELECT unnest(generate_series((SELECT min(release_date) FROM dated_movies),
                                    (SELECT max(trade_date) FROM stage_prices),
                                    INTERVAL 1 DAY)) AS moment)
