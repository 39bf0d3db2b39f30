-- uses: usable_rows
SELECT sector_name, month_start, count(*) AS n_rows, avg(value) AS mean_value,
       avg(value) FILTER (received_at < '2026-01-01') AS previous_mean,
       CASE WHEN min(received_at) >= '2026-01-01' THEN 'new'
            WHEN max(received_at) >= '2026-01-01' THEN 'updated'
            ELSE 'kept' END AS status
FROM usable_rows
WHERE feed = 'raw'
GROUP BY ALL
