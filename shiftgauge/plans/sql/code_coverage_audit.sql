-- uses: current_scores, detailed_employment
SELECT DISTINCT measure, occ_code
FROM current_scores ANTI JOIN detailed_employment USING (occ_code)
