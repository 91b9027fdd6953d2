-- uses: sector_returns, major_days_zero
WITH periods AS (
    SELECT sector_name, min(trade_date) AS first_day,
           (max(trade_date) - min(trade_date)) // 7 + 1 AS weeks
    FROM sector_returns GROUP BY sector_name
), schedule AS (
    SELECT DISTINCT sector_name, trade_date, sector_return FROM major_days_zero
), actual AS (
    SELECT sector_name, count(sector_return) AS release_days, avg(sector_return) AS release_mean
    FROM periods LEFT JOIN schedule USING (sector_name) GROUP BY sector_name
), placebos AS (
    SELECT sector_name, shift, avg(sector_return) AS placebo
    FROM (SELECT sector_name, shift,
                 first_day + ((trade_date - first_day + 7 * shift) % (7 * weeks))::INT AS trade_date
          FROM (SELECT *, unnest(range(1, weeks)) AS shift
                FROM schedule JOIN periods USING (sector_name)))
    JOIN sector_returns USING (sector_name, trade_date)
    GROUP BY sector_name, shift
)
SELECT sector_name, release_days, release_mean, count(placebo) AS placebo_count,
       avg(placebo) AS placebo_mean,
       CASE WHEN count(placebo) > 0 THEN least(1, 2 * (1 + least(
           count(*) FILTER (placebo >= release_mean - 1e-12),
           count(*) FILTER (placebo <= release_mean + 1e-12))) / (count(placebo) + 1))
       END AS p_value
FROM actual LEFT JOIN placebos USING (sector_name)
GROUP BY sector_name, release_days, release_mean
