-- uses: mapped_employment, mapped_values, component_scores
SELECT sector_name, n_codes, ability, observed, applicability, task_share, rating, weight, pc1
FROM (SELECT sector_name, count(DISTINCT occ_code) AS n_codes, coalesce(sum(jobs), 0) AS weight
      FROM mapped_employment GROUP BY ALL)
LEFT JOIN (PIVOT mapped_values
           ON measure IN ('ability', 'observed', 'applicability', 'task_share', 'rating')
           USING max(value) GROUP BY sector_name) USING (sector_name)
LEFT JOIN component_scores ON level = 'mapped' AND id = sector_name
