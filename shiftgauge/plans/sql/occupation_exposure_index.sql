-- uses: occupation_values, component_scores
SELECT occ_code, n_measures, pc1, if(pc1 >= median(pc1) OVER (), 'high', 'low') AS half
FROM (SELECT occ_code, count(value)::INT AS n_measures FROM occupation_values GROUP BY ALL)
LEFT JOIN component_scores ON level = 'occupation' AND id = occ_code
