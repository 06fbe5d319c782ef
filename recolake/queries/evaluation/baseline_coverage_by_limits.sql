-- uses: chronological_split, baseline_blends_by_limits
WITH targets AS (
    SELECT collab_limit, seed_limit, user_id, s.movie_id
    FROM chronological_split s JOIN baseline_blends_by_limits USING (user_id)
    WHERE split_name = 'test' AND rating >= 3 AND rec_rank = 1
)
SELECT collab_limit, seed_limit,
       count(user_id) AS total_test_items,
       count(DISTINCT user_id) AS unique_test_users,
       count(rec_rank) / count(*) AS candidate_coverage,
       count(*) FILTER (rec_rank <= 20) / count(*) AS any_hybrid_coverage,
       count(*) FILTER (rec_rank <= 20 AND collab_score > 0) / count(*) AS collab_only_coverage,
       count(*) FILTER (rec_rank <= 20 AND content_score > 0) / count(*) AS content_only_coverage,
       count(*) FILTER (rec_rank <= 20) / count(*) AS top_k_coverage,
       coalesce(avg(rec_rank) FILTER (rec_rank <= 20), 0) AS avg_rank_in_top_k
FROM (VALUES (1000, 10), (1000, 20), (2000, 10), (2000, 20)) AS limits(collab_limit, seed_limit)
LEFT JOIN targets USING (collab_limit, seed_limit)
LEFT JOIN baseline_blends_by_limits USING (collab_limit, seed_limit, user_id, movie_id)
GROUP BY collab_limit, seed_limit
