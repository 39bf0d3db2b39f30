-- uses: pair_months
SELECT x_id, y_id, month_start, n_months, slope, mean_y - slope * mean_x AS intercept, r
FROM (SELECT x_id, y_id, month_start, count(*) OVER w AS n_months,
             avg(x) OVER w AS mean_x, avg(y) OVER w AS mean_y,
             min(x) OVER w < max(x) OVER w AS x_varies, min(y) OVER w < max(y) OVER w AS y_varies,
             CASE WHEN x_varies THEN if(y_varies, regr_slope(y, x) OVER w, 0) END AS slope,
             CASE WHEN x_varies AND y_varies THEN corr(y, x) OVER w END AS r
      FROM pair_months
      WINDOW w AS (PARTITION BY x_id, y_id ORDER BY month_start
                   RANGE BETWEEN INTERVAL 59 MONTH PRECEDING AND CURRENT ROW))
WHERE n_months >= 24
