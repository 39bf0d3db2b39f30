-- uses: usable_prints, winning_prints
SELECT series_id, month_start, count(*) AS n_rows, count(DISTINCT p.value) AS n_values,
       min(p.value) AS min_value, max(p.value) AS max_value, w.value AS kept_value
FROM usable_prints p JOIN winning_prints w USING (series_id, month_start)
GROUP BY series_id, month_start, w.value
HAVING n_rows > 1
