-- uses: exposure_points
SELECT sector_name, residual, leverage, slope_without,
       residual ^ 2 * leverage
           / nullif(2 * sum(residual ^ 2) OVER () / (n - 2) * (1 - leverage) ^ 2, 0)
           AS cooks_distance
FROM (SELECT sector_name, count(*) OVER () AS n,
             y - regr_intercept(y, x) OVER () - regr_slope(y, x) OVER () * x AS residual,
             1 / n + (x - avg(x) OVER ()) ^ 2 / regr_sxx(y, x) OVER () AS leverage,
             regr_slope(y, x) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                                    EXCLUDE CURRENT ROW) AS slope_without
      FROM exposure_points)
WHERE n >= 4
