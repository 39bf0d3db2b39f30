-- uses: monthly_panel
WITH months AS (
    SELECT * FROM monthly_panel WHERE feed = 'adjusted' AND month_start >= '2022-01-01'),
levels AS (
    SELECT sector_name,
           nullif(avg(mean_value) FILTER (month_start = '2022-11-01'), 0) AS base,
           avg(mean_value) FILTER (month_start BETWEEN '2026-03-01' AND '2026-06-01') AS late
    FROM months GROUP BY ALL)
SELECT sector_name, month_start, mean_value,
       100 * mean_value / base AS rebased, (late / base - 1) * 100 AS late_change
FROM months JOIN levels USING (sector_name)
