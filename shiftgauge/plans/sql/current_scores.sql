SELECT measure,
       if(measure = 'rating', s.occ_code[:7], coalesce(new_code, s.occ_code)) AS occ_code,
       CASE WHEN isfinite(score) THEN score END AS score
FROM occupation_scores s
LEFT JOIN code_crosswalk
    ON old_code = CASE WHEN measure IN ('ability', 'task_share') THEN s.occ_code END
WHERE s.occ_code IS NOT NULL
  AND measure IN ('ability', 'observed', 'applicability', 'task_share', 'rating')
