-- uses: declared_pairs, loaded_series
SELECT x_id, y_id, a.month_start, a.value AS x, b.value AS y
FROM declared_pairs
JOIN loaded_series a ON a.series_id = x_id
JOIN loaded_series b ON b.series_id = y_id AND b.month_start = a.month_start
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
