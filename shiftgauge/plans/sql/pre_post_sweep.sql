-- uses: usable_rows
SELECT event_date, window_years, sector_name,
       avg(value) FILTER (report_date < event_date) AS pre_avg,
       avg(value) FILTER (report_date >= event_date) AS post_avg,
       (post_avg - pre_avg) / nullif(pre_avg, 0) * 100 AS pct_change
FROM (SELECT *, unnest([1, 2, 3]) AS window_years
      FROM (SELECT *, unnest(['2020-03-01', '2022-11-30', '2025-02-24'])::DATE AS event_date
            FROM usable_rows WHERE feed = 'raw'))
WHERE report_date >= event_date - to_years(window_years)
  AND report_date < event_date + to_years(window_years)
GROUP BY event_date, window_years, sector_name
HAVING pre_avg IS NOT NULL
