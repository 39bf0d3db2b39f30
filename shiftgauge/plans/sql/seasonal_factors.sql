-- uses: usable_rows
WITH days AS (
    SELECT feed, sector_name, area_id, report_date, avg(value) AS level
    FROM usable_rows GROUP BY ALL)
SELECT sector_name, weekofyear(report_date)::INT AS iso_week, count(*) AS n_matches,
       exp(avg(ln(r.level) - ln(a.level))) AS factor
FROM days r JOIN days a USING (sector_name, area_id, report_date)
WHERE r.feed = 'raw' AND a.feed = 'adjusted' AND r.level > 0 AND a.level > 0
GROUP BY ALL
