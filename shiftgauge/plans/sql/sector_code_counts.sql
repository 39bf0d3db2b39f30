-- uses: sector_mapping
SELECT *, row_number() OVER (ORDER BY n_codes DESC, sector_name) AS size_rank,
       (sum(n_codes) OVER ())::BIGINT AS total_codes, count(*) OVER () AS total_sectors
FROM (SELECT m.sector_name, count(*) AS n_codes, count(*) FILTER (is_exact) AS n_exact,
             count(*) FILTER (NOT is_exact) AS n_prefix,
             count(*) FILTER (is_exact IS NULL) AS n_default
      FROM sector_mapping m LEFT JOIN sector_rules USING (code_pattern)
      GROUP BY ALL)
