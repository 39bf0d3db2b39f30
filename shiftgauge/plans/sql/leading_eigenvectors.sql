-- uses: complete_z_scores
-- Power iteration from the unit vector of ability, which leaves its loading positive.
WITH RECURSIVE correlations AS MATERIALIZED (
    SELECT level, a.measure, b.measure AS other, corr(a.z, b.z) AS r
    FROM complete_z_scores a JOIN complete_z_scores b USING (level, id)
    GROUP BY ALL),
steps AS (
    SELECT level, measure, r AS entry, 0 AS step FROM correlations WHERE other = 'ability'
    UNION ALL
    SELECT c.level, c.measure, sum(r * entry) / 3, step + 1
    FROM correlations c JOIN steps s ON s.level = c.level AND s.measure = c.other
    WHERE step < 200
    GROUP BY c.level, c.measure, step)
SELECT level, measure, entry / sqrt(sum(entry ^ 2) OVER (PARTITION BY level)) AS loading
FROM steps
WHERE step = 200
  AND level NOT IN (SELECT level FROM complete_z_scores
                    GROUP BY level, measure HAVING min(value) = max(value))
