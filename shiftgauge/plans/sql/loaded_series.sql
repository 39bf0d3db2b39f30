-- uses: winning_prints, load_daily_series
SELECT * EXCLUDE (feed) FROM winning_prints
UNION ALL
SELECT * EXCLUDE (n_values) FROM load_daily_series
