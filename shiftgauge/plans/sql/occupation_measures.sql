-- uses: occupation_values
PIVOT occupation_values
ON measure IN ('ability', 'observed', 'applicability', 'task_share', 'rating')
USING max(value) GROUP BY occ_code
