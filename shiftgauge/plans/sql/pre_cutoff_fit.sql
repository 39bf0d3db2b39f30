-- uses: declared_pairs, pair_months
SELECT x_id, y_id, n_months, mean_y - coefficient * mean_x AS intercept, coefficient
FROM (SELECT x_id, y_id, count(x) AS n_months, avg(x) AS mean_x, avg(y) AS mean_y,
             CASE WHEN min(x) < max(x)
                  THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS coefficient
      FROM declared_pairs
      LEFT JOIN (FROM pair_months WHERE month_start < '2020-03-01') USING (x_id, y_id)
      GROUP BY ALL)
