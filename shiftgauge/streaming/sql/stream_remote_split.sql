-- uses: usable_rows
SELECT sector_name, p.month_start, count(*) AS n_matches,
       avg(p.value * s.value / 100) AS mean_remote,
       avg(p.value * (1 - s.value / 100)) AS mean_onsite
FROM usable_rows p JOIN usable_rows s USING (sector_name, area_id, report_date)
WHERE p.feed = 'adjusted' AND s.feed = 'remote' AND s.value BETWEEN 0 AND 100
  AND s.received_at BETWEEN p.received_at - INTERVAL 7 DAY AND p.received_at + INTERVAL 7 DAY
GROUP BY ALL
