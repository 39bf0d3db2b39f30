-- uses: usable_rows
SELECT DISTINCT sector_name, area_id, report_date, value
FROM usable_rows
WHERE feed = 'remote' AND value BETWEEN 0 AND 100
