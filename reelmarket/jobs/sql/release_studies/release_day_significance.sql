-- uses: major_days_zero, sector_returns
SELECT sector_name, release_days, other_days, release_mean, other_mean,
       CASE WHEN release_variance + other_variance > 1e-28
            THEN (release_mean - other_mean)
                 / sqrt(release_variance / release_days + other_variance / other_days)
       END AS t_statistic
FROM (SELECT sector_name,
             count(*) FILTER (is_zero) AS release_days,
             count(*) FILTER (NOT is_zero) AS other_days,
             avg(sector_return) FILTER (is_zero) AS release_mean,
             avg(sector_return) FILTER (NOT is_zero) AS other_mean,
             var_samp(sector_return) FILTER (is_zero) AS release_variance,
             var_samp(sector_return) FILTER (NOT is_zero) AS other_variance
      FROM (SELECT *, EXISTS (FROM major_days_zero AS zero
                              WHERE zero.sector_name = days.sector_name
                                AND zero.day_no = days.day_no) AS is_zero
            FROM sector_returns AS days)
      GROUP BY ALL)
