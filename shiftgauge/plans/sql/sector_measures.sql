-- uses: sector_values, occupation_measures, detailed_employment, sector_mapping
SELECT sector_name, ability, observed, applicability, task_share, rating, weight
FROM (SELECT sector_name, coalesce(sum(jobs), 0) AS weight
      FROM detailed_employment
      JOIN occupation_measures USING (occ_code)
      JOIN sector_mapping USING (occ_code)
      GROUP BY ALL)
LEFT JOIN (PIVOT sector_values
           ON measure IN ('ability', 'observed', 'applicability', 'task_share', 'rating')
           USING max(value) GROUP BY sector_name) USING (sector_name)
