-- uses: pre_cutoff_fit, pair_months
WITH testable AS (
    SELECT x_id, y_id FROM pair_months WHERE month_start < '2020-03-01' GROUP BY x_id, y_id
    HAVING count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AND regr_r2(y, x) < 1 - 1e-10),
scored AS (
    SELECT *, intercept + coefficient * x AS predicted
    FROM pair_months JOIN testable USING (x_id, y_id) JOIN pre_cutoff_fit USING (x_id, y_id))
SELECT x_id, y_id,
       CASE WHEN month_start < '2020-03-01' THEN 'fit'
            WHEN month_start < '2022-12-01' THEN 'shock' ELSE 'after' END AS era,
       count(*) AS n_months, avg(y) AS mean_actual, avg(predicted) AS mean_predicted,
       sqrt(avg((y - predicted) ^ 2)) AS rmse, max(month_start) AS last_month,
       arg_max(y, month_start) AS last_actual, arg_max(predicted, month_start) AS last_predicted
FROM scored
GROUP BY ALL
