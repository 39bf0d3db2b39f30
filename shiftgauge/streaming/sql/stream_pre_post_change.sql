-- uses: usable_rows
SELECT sector_name,
       count(*) FILTER (report_date < '2025-02-24') AS n_pre,
       count(*) FILTER (report_date >= '2025-02-24') AS n_post,
       avg(value) FILTER (report_date < '2025-02-24') AS pre_avg,
       avg(value) FILTER (report_date >= '2025-02-24') AS post_avg,
       (post_avg - pre_avg) / nullif(pre_avg, 0) * 100 AS pct_change
FROM usable_rows
WHERE feed = 'raw' AND report_date BETWEEN '2024-02-24' AND '2026-02-23'
GROUP BY sector_name
HAVING n_pre > 0
