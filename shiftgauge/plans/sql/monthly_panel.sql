-- uses: usable_rows
SELECT feed, sector_name, month_start, count(*) AS n_rows, avg(value) AS mean_value
FROM usable_rows
GROUP BY ALL
