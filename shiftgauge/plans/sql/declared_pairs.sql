SELECT DISTINCT x_id, y_id
FROM (SELECT unnest(compare_with) AS x_id, series_id AS y_id FROM series_catalog)
WHERE x_id IS NOT NULL
