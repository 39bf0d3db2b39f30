-- uses: sector_measures, component_scores
SELECT m.*, pc1
FROM sector_measures m LEFT JOIN component_scores ON level = 'sector' AND id = sector_name
