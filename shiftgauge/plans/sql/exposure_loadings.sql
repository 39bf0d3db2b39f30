-- uses: complete_z_scores, leading_eigenvectors, component_scores
SELECT measure, count(*) AS n_sectors, avg(value) AS mean, stddev_samp(value) AS sd, loading,
       (SELECT var_samp(projection) / 5 FROM component_scores WHERE level = 'sector')
           AS variance_share
FROM complete_z_scores LEFT JOIN leading_eigenvectors USING (level, measure)
WHERE level = 'sector'
GROUP BY measure, loading
