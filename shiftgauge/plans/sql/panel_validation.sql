-- uses: feed_rows
SELECT feed,
       CASE WHEN sector_name IS NULL THEN 'no_sector'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
            WHEN value < 0 OR (feed = 'remote' AND value > 100) THEN 'out_of_range'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows,
       count(DISTINCT (sector_name, area_id, date_string, value, received_at)) AS n_distinct
FROM feed_rows
GROUP BY ALL
