-- uses: winning_prints
SELECT * EXCLUDE (feed) FROM winning_prints WHERE feed = 'observations'
