-- uses: loaded_series
SELECT *
FROM (SELECT *, unnest((SELECT list(DISTINCT month_start) FROM loaded_series)) AS month_start
      FROM (SELECT DISTINCT series_id, series_name FROM loaded_series))
LEFT JOIN loaded_series USING (series_id, series_name, month_start)
