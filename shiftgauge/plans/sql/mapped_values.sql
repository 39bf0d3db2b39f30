-- uses: mapped_employment, occupation_values
SELECT sector_name, measure, sum(value * jobs) / sum(jobs) AS value
FROM mapped_employment JOIN occupation_values USING (occ_code)
WHERE value IS NOT NULL AND jobs > 0
GROUP BY ALL
