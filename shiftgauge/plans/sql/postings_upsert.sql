-- uses: usable_rows
SELECT sector_name, area_id, report_date, value, received_at
FROM usable_rows
WHERE feed = 'raw' AND area_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sector_name, area_id, report_date ORDER BY received_at DESC, value DESC) = 1
