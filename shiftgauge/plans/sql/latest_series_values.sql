-- uses: loaded_series
SELECT l.series_id, l.series_name, l.month_start AS last_month, l.value AS last_value,
       e.value AS year_ago_value, (l.value - e.value) / nullif(e.value, 0) * 100 AS pct_change
FROM loaded_series l
LEFT JOIN loaded_series e
    ON e.series_id = l.series_id AND e.month_start = l.month_start - INTERVAL 12 MONTH
WHERE l.value IS NOT NULL
QUALIFY l.month_start = max(l.month_start) OVER (PARTITION BY l.series_id)
