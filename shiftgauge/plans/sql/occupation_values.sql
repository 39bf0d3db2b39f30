-- uses: current_scores
SELECT occ_code, measure, avg(score) AS value FROM current_scores GROUP BY ALL
