WITH texts AS (
    SELECT 'movie_rows' AS origin, release_date AS text FROM movie_rows
    UNION ALL SELECT 'movie_updates', release_date FROM movie_updates
    UNION ALL SELECT 'price_rows', trade_date FROM price_rows
    UNION ALL SELECT 'price_updates', trade_date FROM price_updates
), dates AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                   THEN try_cast(text AS DATE) END AS usable
    FROM texts
)
SELECT source, count(origin) AS total_rows, count(origin) - count(text) AS null_dates,
       count(text) - count(usable) AS bad_dates, min(usable) AS first_date, max(usable) AS last_date
FROM unnest(['movie_rows', 'movie_updates', 'price_rows', 'price_updates', 'all']) AS s (source)
LEFT JOIN dates ON source IN (origin, 'all')
GROUP BY ALL
