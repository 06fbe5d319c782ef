-- uses: baseline_candidates_by_limit
SELECT * EXCLUDE (collab_limit) FROM baseline_candidates_by_limit WHERE collab_limit = 2000
