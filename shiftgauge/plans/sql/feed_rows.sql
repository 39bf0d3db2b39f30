-- Every row of the three daily feeds, with its date if that is a real one.
SELECT *,
       CASE WHEN regexp_full_match(date_string, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND date_string >= '0001'
            THEN try_cast(date_string AS DATE) END AS report_date
FROM (SELECT 'raw' AS feed, * FROM sector_postings
      UNION ALL SELECT 'adjusted', * FROM adjusted_postings
      UNION ALL SELECT 'remote', * FROM remote_shares)
