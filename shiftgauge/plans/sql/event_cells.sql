-- uses: monthly_panel, exposure_index
SELECT e.*, month_start, ln(mean_value) AS log_value
FROM monthly_panel JOIN exposure_index e USING (sector_name)
WHERE feed = 'adjusted' AND month_start >= '2021-01-01' AND mean_value > 0 AND pc1 IS NOT NULL
QUALIFY count(DISTINCT pc1) OVER (PARTITION BY month_start) >= 2
