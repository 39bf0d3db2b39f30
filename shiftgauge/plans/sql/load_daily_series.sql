WITH dated AS (
    SELECT series_id, date_trunc('month', try_cast(date_string AS DATE))::DATE AS month_start,
           CASE WHEN isfinite(value) THEN value END AS reading
    FROM daily_series
    WHERE regexp_full_match(date_string, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(month_start) >= 1),
calendar AS (
    SELECT series_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY series_id)
SELECT series_id, series_name, month_start,
       CASE WHEN isfinite(avg(reading) * multiplier) THEN avg(reading) * multiplier END AS value,
       count(reading) AS n_values
FROM calendar
JOIN series_catalog USING (series_id)
LEFT JOIN dated USING (series_id, month_start)
WHERE feed = 'daily'
GROUP BY series_id, series_name, month_start, multiplier
