-- uses: sector_levels
WITH known AS (
    SELECT * FROM sector_levels WHERE level IS NOT NULL
), calendar AS (
    SELECT sector_name,
           unnest(generate_series(min(trade_date), (SELECT max(trade_date) FROM sector_levels),
                                  INTERVAL 1 DAY))::DATE AS date
    FROM known GROUP BY sector_name
)
SELECT calendar.sector_name, date, level AS average_close_price,
       (date - trade_date)::INT AS days_stale
FROM calendar ASOF JOIN known ON calendar.sector_name = known.sector_name AND date >= trade_date
