-- uses: rebased_panel, exposure_index
SELECT half, month_start, sector_name,
       weight / sum(weight) OVER (PARTITION BY half, month_start) AS weight_share,
       weight_share * (rebased - 100) AS contribution
FROM rebased_panel
JOIN (SELECT *, if(pc1 >= median(pc1) OVER (), 'high', 'low') AS half FROM exposure_index)
    USING (sector_name)
WHERE rebased IS NOT NULL AND weight > 0
