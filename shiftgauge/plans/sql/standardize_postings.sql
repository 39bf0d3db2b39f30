-- uses: usable_rows
SELECT sector_name, area_id, report_date, value,
       CASE WHEN min(value) OVER () < max(value) OVER ()
            THEN (value - avg(value) OVER ()) / stddev_samp(value) OVER () END AS z_all,
       CASE WHEN min(value) OVER own < max(value) OVER own
            THEN (value - avg(value) OVER own) / stddev_samp(value) OVER own END AS z_sector,
       value / nullif(max(value) OVER (), 0) AS share_of_max,
       if(value >= median(value) OVER (), 'high', 'low') AS half
FROM usable_rows
WHERE feed = 'raw'
WINDOW own AS (PARTITION BY sector_name)
