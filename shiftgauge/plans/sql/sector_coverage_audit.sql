-- uses: usable_rows, exposure_index
SELECT sector_name,
       bool_or(feed = 'raw') AS in_raw,
       bool_or(feed = 'adjusted') AS in_adjusted,
       bool_or(feed = 'remote') AS in_remote,
       bool_or(feed = 'exposure') AS in_exposure,
       bool_or(pc1 IS NOT NULL) AS has_pc1
FROM (SELECT sector_name, feed, NULL AS pc1 FROM usable_rows
      UNION ALL SELECT sector_name, 'exposure', pc1 FROM exposure_index)
GROUP BY sector_name
HAVING NOT (in_raw AND in_adjusted AND in_remote AND in_exposure AND has_pc1)
