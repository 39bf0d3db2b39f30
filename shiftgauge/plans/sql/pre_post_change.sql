-- uses: usable_rows
SELECT sector_name,
       avg(value) FILTER (report_date < '2022-11-30') AS pre_avg,
       avg(value) FILTER (report_date >= '2022-11-30') AS post_avg,
       (post_avg - pre_avg) / nullif(pre_avg, 0) * 100 AS pct_change
FROM usable_rows
WHERE feed = 'raw' AND report_date BETWEEN '2021-11-30' AND '2023-11-29'
GROUP BY sector_name
HAVING pre_avg IS NOT NULL
