-- uses: usable_rows
SELECT feed, n_rows, n_sectors, n_days, first_day, last_day,
       min_per_sector, mean_per_sector, max_per_sector, min_per_day, mean_per_day, max_per_day
FROM (SELECT feed, sum(n)::BIGINT AS n_rows, count(*) AS n_sectors,
             min(n) AS min_per_sector, avg(n) AS mean_per_sector, max(n) AS max_per_sector
      FROM (SELECT feed, sector_name, count(*) AS n FROM usable_rows GROUP BY ALL)
      GROUP BY ALL)
JOIN (SELECT feed, count(*) AS n_days, min(report_date) AS first_day, max(report_date) AS last_day,
             min(n) AS min_per_day, avg(n) AS mean_per_day, max(n) AS max_per_day
      FROM (SELECT feed, report_date, count(*) AS n FROM usable_rows GROUP BY ALL)
      GROUP BY ALL) USING (feed)
