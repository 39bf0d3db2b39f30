-- uses: occupation_values, detailed_employment, measure_order
WITH points AS (
    SELECT a.measure AS x_measure, b.measure AS y_measure, a.value AS x, b.value AS y, jobs AS w,
           x - sum(w * x) OVER pair / sum(w) OVER pair AS dx,
           y - sum(w * y) OVER pair / sum(w) OVER pair AS dy
    FROM detailed_employment
    JOIN occupation_values a USING (occ_code)
    JOIN occupation_values b USING (occ_code)
    WHERE jobs > 0 AND a.value IS NOT NULL AND b.value IS NOT NULL
    WINDOW pair AS (PARTITION BY a.measure, b.measure))
SELECT x_measure, y_measure, count(w) AS n_rows, coalesce(sum(w), 0) AS total_weight,
       sum(w * x) / sum(w) AS mean_x, sum(w * y) / sum(w) AS mean_y,
       sum(w * dx * dy) / sum(w) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy)) END AS r
FROM (SELECT a.measure AS x_measure, b.measure AS y_measure
      FROM measure_order a JOIN measure_order b ON a.place <= b.place)
LEFT JOIN points USING (x_measure, y_measure)
GROUP BY ALL
