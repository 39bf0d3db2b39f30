-- uses: usable_rows
SELECT sector_name, month_start, count(*) AS n_rows, avg(value) AS mean_value,
       max(received_at) AS last_received
FROM usable_rows
WHERE feed = 'adjusted'
GROUP BY ALL
