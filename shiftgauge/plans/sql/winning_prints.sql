-- uses: usable_prints
SELECT feed, series_id, series_name, month_start, value
FROM usable_prints
QUALIFY row_number() OVER (
    PARTITION BY series_id, month_start ORDER BY day DESC, received_at DESC, value DESC) = 1
