-- uses: usable_rows
SELECT feed, month_start, count(*) AS n_readings, count(*) FILTER (delay > 7) AS n_late,
       count(*) FILTER (n_values > 1) AS n_revised, avg(delay) AS mean_lag_days,
       max(delay)::INT AS max_lag_days, max(latest) AS last_received
FROM (SELECT feed, month_start, min(received_at)::DATE - report_date AS delay,
             count(DISTINCT value) AS n_values, max(received_at) AS latest
      FROM usable_rows
      GROUP BY feed, month_start, sector_name, area_id, report_date)
GROUP BY ALL
