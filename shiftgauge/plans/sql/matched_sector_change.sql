-- uses: like_for_like
-- Brute force on purpose: every pair is compared, which the job avoids.
SELECT * EXCLUDE (distance)
FROM (SELECT h.sector_name, l.sector_name AS match_name, h.remote_share,
             l.remote_share AS match_share, h.pct_change, l.pct_change AS match_change,
             h.pct_change - l.pct_change AS change_gap,
             coalesce(abs(h.remote_share - l.remote_share), 0) AS distance
      FROM like_for_like h LEFT JOIN like_for_like l ON l.exposure_group = 'lo'
      WHERE h.exposure_group = 'hi'
      QUALIFY distance <= min(distance) OVER (PARTITION BY h.sector_name) + 1e-9)
QUALIFY row_number() OVER (PARTITION BY sector_name ORDER BY match_name) = 1
