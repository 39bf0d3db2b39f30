WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM code_crosswalk WHERE old_code IS NOT NULL AND new_code IS NOT NULL),
reach AS (
    SELECT old_code AS origin, old_code FROM links
    UNION
    SELECT origin, b.old_code
    FROM reach JOIN links a USING (old_code) JOIN links b ON b.new_code = a.new_code),
labelled AS (
    FROM links JOIN (SELECT old_code, min(origin) AS family FROM reach GROUP BY ALL) USING (old_code))
SELECT *, count(*) FILTER (code_system = 'old') OVER (PARTITION BY family) AS n_old,
       count(*) FILTER (code_system = 'new') OVER (PARTITION BY family) AS n_new
FROM (SELECT 'old' AS code_system, old_code AS occ_code, family FROM labelled
      UNION SELECT 'new', new_code, family FROM labelled)
