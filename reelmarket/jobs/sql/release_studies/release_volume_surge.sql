-- uses: typed_prices, major_releases
WITH volumes AS (
    SELECT sector_name, trade_date, sum(exact_volume) AS volume
    FROM (SELECT DISTINCT ON (symbol, trade_date) * FROM typed_prices
          WHERE trade_date IS NOT NULL AND exact_volume >= 0 ORDER BY line_id DESC)
    JOIN (SELECT DISTINCT * FROM sector_map) USING (symbol)
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN count(*) OVER earlier = 20 THEN avg(volume) OVER earlier END AS usual_volume
    FROM volumes
    WINDOW earlier AS (
        PARTITION BY sector_name ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT row_id, title, compared.*, volume / nullif(usual_volume, 0) AS volume_ratio
FROM major_releases JOIN compared ON trade_date BETWEEN release_date AND release_date + 7
QUALIFY row_number() OVER (PARTITION BY row_id, sector_name ORDER BY trade_date) = 1
