-- uses: occupation_values, detailed_employment, sector_mapping
SELECT sector_name, measure, sum(value * jobs) / sum(jobs) AS value
FROM detailed_employment JOIN occupation_values USING (occ_code) JOIN sector_mapping USING (occ_code)
WHERE value IS NOT NULL AND jobs > 0
GROUP BY ALL
