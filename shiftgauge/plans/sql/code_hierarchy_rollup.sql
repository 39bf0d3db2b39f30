-- uses: occupation_values
SELECT level, prefix, measure, count(*) AS n_codes, avg(value) AS mean_score
FROM (SELECT *, unnest(['major', 'minor', 'broad']) AS level,
             unnest([occ_code[:2], occ_code[:4], occ_code[:5]]) AS prefix
      FROM occupation_values WHERE length(occ_code) = 7 AND value IS NOT NULL)
GROUP BY ALL
