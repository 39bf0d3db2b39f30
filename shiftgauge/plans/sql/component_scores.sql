-- uses: complete_z_scores, leading_eigenvectors
SELECT *, projection / stddev_pop(projection) OVER (PARTITION BY level) AS pc1
FROM (SELECT level, id, sum(z * loading ORDER BY measure) AS projection
      FROM complete_z_scores JOIN leading_eigenvectors USING (level, measure)
      GROUP BY ALL)
