-- uses: typed_lines, typed_movies
WITH deliveries AS (
    SELECT epoch_us(received_at) // 86400000000 AS day FROM price_updates
    UNION SELECT epoch_us(received_at) // 86400000000 FROM movie_updates
), lines AS (
    SELECT *, CASE WHEN load_no = 2 THEN epoch_us(received_at) // 86400000000 ELSE -1 END AS came
    FROM typed_lines JOIN (SELECT DISTINCT * FROM sector_map) USING (symbol)
), records AS (
    SELECT *, coalesce(epoch_us(received_at) // 86400000000, -1) AS came FROM typed_movies
), touched AS (
    SELECT DISTINCT sector_name, trade_date, came,
           came = min(came) OVER (PARTITION BY sector_name, trade_date) AS is_new
    FROM lines WHERE trade_date IS NOT NULL AND symbol IN (SELECT symbol FROM symbol_meta)
)
SELECT DATE '1970-01-01' + day::INT AS delivery_date,
       (SELECT count(*) FROM lines WHERE came = day) AS prices_added,
       (SELECT count(*) FROM records WHERE came = day) AS movies_added,
       (SELECT count(*) FROM touched WHERE came = day AND is_new) AS new_fact_rows,
       (SELECT count(*) FROM touched WHERE came = day AND NOT is_new) AS revised_fact_rows,
       nullif((SELECT count(*) FROM records WHERE came <= day), 0) AS last_movie_id,
       CASE WHEN first_release <= last_price THEN last_price END AS calendar_end
FROM (SELECT day, (SELECT min(release_date) FROM records WHERE came <= day) AS first_release,
             (SELECT max(trade_date) FROM lines WHERE came <= day) AS last_price
      FROM deliveries)
