-- uses: postings_upsert
SELECT sector_name, area_id, report_date AS last_date, value AS last_value,
       lead(report_date) OVER newest AS previous_date, lead(value) OVER newest AS previous_value
FROM postings_upsert
WINDOW newest AS (PARTITION BY sector_name, area_id ORDER BY report_date DESC)
QUALIFY row_number() OVER newest = 1
