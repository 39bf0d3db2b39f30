SELECT occ_code, occ_title,
       CASE WHEN regexp_full_match(tot_emp, '[0-9]+') THEN try_cast(tot_emp AS DOUBLE) END AS jobs
FROM occupation_employment
WHERE o_group = 'detailed' AND naics = '000000' AND occ_code IS NOT NULL
