-- uses: exposure_index, pre_post_change
SELECT sector_name, pc1 AS x, pct_change AS y, weight
FROM exposure_index JOIN pre_post_change USING (sector_name)
WHERE pc1 IS NOT NULL AND pct_change IS NOT NULL
