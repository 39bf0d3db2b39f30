-- uses: feed_rows
SELECT *, date_trunc('month', report_date)::DATE AS month_start
FROM feed_rows
WHERE sector_name IS NOT NULL AND report_date IS NOT NULL AND isfinite(value)
