-- uses: exposure_points
SELECT quintile, count(*) AS n_sectors, sum(w) AS weight,
       sum(w * x) / sum(w) AS mean_pc1, sum(w * y) / sum(w) AS mean_change
FROM (SELECT x, y, weight AS w,
             (1 + floor(5 * (sum(w) OVER (ORDER BY x, sector_name) - w) / sum(w) OVER ()))::INT
                 AS quintile
      FROM exposure_points WHERE weight > 0)
GROUP BY ALL
