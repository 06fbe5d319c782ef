-- uses: merge_rating_feed
SELECT user_id, count(*) AS interaction_count, avg(rating) AS user_mean,
       max(rated_at) AS last_rated_at, count(*) >= 5 AS hybrid_eligible
FROM merge_rating_feed
GROUP BY user_id
