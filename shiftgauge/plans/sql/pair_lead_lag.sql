-- uses: declared_pairs, loaded_series
WITH early AS (FROM loaded_series WHERE month_start < '2020-03-01' AND value IS NOT NULL),
shifted AS (
    SELECT x_id, y_id, lag_months, value AS y, (month_start - to_months(lag_months))::DATE AS earlier
    FROM (SELECT *, unnest(range(-12, 13))::INT AS lag_months FROM declared_pairs)
    JOIN early ON series_id = y_id)
SELECT x_id, y_id, lag_months, count(*) AS n_months,
       CASE WHEN min(y) < max(y) AND min(value) < max(value) THEN corr(y, value) END AS r
FROM shifted JOIN early ON series_id = x_id AND month_start = earlier
GROUP BY x_id, y_id, lag_months
HAVING n_months >= 24
