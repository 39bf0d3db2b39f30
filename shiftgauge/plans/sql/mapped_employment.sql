-- uses: detailed_employment, occupation_measures
-- The employment rows of scored occupations that an exact rule places.
SELECT occ_code, sector_name, jobs
FROM detailed_employment
JOIN occupation_measures USING (occ_code)
JOIN sector_rules ON is_exact AND code_pattern = occ_code
WHERE occ_code != '' AND sector_name != ''
