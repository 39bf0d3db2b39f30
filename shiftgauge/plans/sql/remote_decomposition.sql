-- uses: monthly_panel
SELECT sector_name, month_start, p.mean_value AS postings, s.mean_value AS share,
       ln(postings * (1 - share / 100)) AS log_onsite,
       ln(postings * share / 100) AS log_remote,
       log_remote - log_onsite AS gap
FROM monthly_panel p JOIN monthly_panel s USING (sector_name, month_start)
WHERE p.feed = 'adjusted' AND s.feed = 'remote'
  AND month_start BETWEEN '2021-01-01' AND '2026-05-01'
  AND postings > 0 AND share > 0 AND share < 100
