-- uses: sector_values, mapped_values, occupation_values
-- Sectors and occupations that have all five measures, standardised within their level.
SELECT *, (value - avg(value) OVER w) / stddev_samp(value) OVER w AS z
FROM (FROM (SELECT 'sector' AS level, sector_name AS id, measure, value FROM sector_values
            UNION ALL
            SELECT 'mapped', sector_name, measure, value FROM mapped_values
            UNION ALL
            SELECT 'occupation', occ_code, measure, value FROM occupation_values)
      QUALIFY count(value) OVER (PARTITION BY level, id) = 5)
WINDOW w AS (PARTITION BY level, measure)
