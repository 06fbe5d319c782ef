-- uses: baseline_candidates_by_limit, content_scores_by_limit
-- All candidates of every user, ranked but not cut, for each pair of limits.
WITH sides AS (
    SELECT collab_limit, seed_limit, user_id, movie_id,
           coalesce(collab_score, 0) AS collab_score, coalesce(content_score, 0) AS content_score
    FROM (SELECT *, unnest([10, 20]) AS seed_limit FROM baseline_candidates_by_limit)
    FULL JOIN (SELECT *, unnest([1000, 2000]) AS collab_limit FROM content_scores_by_limit)
        USING (collab_limit, seed_limit, user_id, movie_id)
)
SELECT *, 0.75 * collab_score + 0.25 * content_score AS hybrid_score,
       row_number() OVER (
           PARTITION BY collab_limit, seed_limit, user_id
           ORDER BY round(hybrid_score, 9) DESC, round(collab_score, 9) DESC,
                    round(content_score, 9) DESC, movie_id
       )::INT AS rec_rank
FROM sides
